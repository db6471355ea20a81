"""Fingerprints of documents that tell whether, how much and where two versions differ.

A fingerprint is a Merkle tree: a digest of the text over digests of its sections,
over those of their paragraphs. Equal roots mean equal texts, and only below
sections whose digests differ do paragraphs need to be compared. Each text also
keeps short digests of its clauses, which measure how much of it another one shares.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A section ends behind each paragraph whose digest begins so: one in 16, wherever it stands, so that an added or
# removed paragraph changes no other section.
SECTION_END = "0"
# What lies between clauses. Texts that use other marks are measured line by line.
CLAUSE_END = "[.,;:!?\n]"
# The lower bits of a clause's digest hold its length.
LENGTH_BITS = 14
LONGEST = (1 << LENGTH_BITS) - 1


def clauses(text: Column) -> Column:
    """The distinct clauses of a text, each as a 64-bit number of its hash and its length."""
    return F.array_distinct(F.transform(F.split(text, CLAUSE_END), lambda clause: F.shiftleft(
        F.xxhash64(clause), LENGTH_BITS).bitwiseOR(F.least(F.length(clause), F.lit(LONGEST)).cast("long"))))


def likeness(a: Column, b: Column) -> Column:
    """The share, from 0 to 1, that the clauses of two texts have in common; 1 for two texts without any."""
    size = lambda found: F.aggregate(found, F.lit(0).cast("long"), lambda sum, x: sum + x.bitwiseAND(F.lit(LONGEST)))
    both = size(a) + size(b)
    return F.when(both == 0, 1.0).otherwise(2 * size(F.array_intersect(a, b)) / both)


def _node(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def add_tree(rows: DataFrame, text_col: str, name: str) -> DataFrame:
    """``rows`` with the struct ``name``: the fingerprint of ``text_col``.

    Its fields are ``root``, ``sections`` (``digest``, ``first``: the number of its
    first paragraph from 0, ``paragraphs``: their digests) and ``clauses``. Paragraphs
    are lines. A null text counts as empty, which is one empty paragraph. A column
    ``name`` is replaced; other columns may have any names.
    """
    others = [c for c in rows.columns if c != name]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # One step for each level, so that no level is computed twice.
    found = rows.select(F.struct(*others).alias("row"), clauses(text).alias("clauses"),
                        F.transform(F.split(text, "\n"), lambda p: F.sha2(p, 256)).alias("paragraphs"))
    ends = F.filter(F.transform("paragraphs", lambda p, i: F.when(
        p.startswith(SECTION_END) | (i == F.size("paragraphs") - 1), i + 1)), lambda end: end.isNotNull())
    found = found.withColumn("ends", ends)
    sections = F.transform("ends", lambda end, i: F.struct(
        F.when(i > 0, F.get("ends", i - 1)).otherwise(0).alias("first"), end.alias("end")))
    found = found.withColumn("sections", F.transform(sections, lambda s: F.struct(
        s["first"].alias("first"), F.slice("paragraphs", s["first"] + 1, s["end"] - s["first"]).alias("paragraphs"))))
    found = found.withColumn("sections", F.transform("sections", lambda s: F.struct(
        _node(s["paragraphs"]).alias("digest"), s["first"].alias("first"), s["paragraphs"].alias("paragraphs"))))
    tree = F.struct(_node(F.col("sections.digest")).alias("root"), "sections", "clauses")
    return found.select("row.*", tree.alias(name))


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it for each element of an array."""
    return F.get(F.transform(F.array(value), use), 0)


def changed_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` doesn't have.

    Sections that both have are passed over. A paragraph moved out of a section
    that changed still counts as had.
    """
    def only_in(tree: Column, other: Column) -> Column:
        return _given(F.array_except(tree["sections"]["digest"], other["sections"]["digest"]), lambda apart: F.filter(
            tree["sections"], lambda s: F.array_contains(apart, s["digest"])))

    def numbers(after: Column, added: Column) -> Column:
        return F.flatten(F.transform(after, lambda s: F.filter(F.transform(s["paragraphs"], lambda p, i: F.when(
            F.array_contains(added, p), s["first"] + i)), lambda at: at.isNotNull())))

    return _given(only_in(new, old), lambda after: _given(
        F.array_except(F.flatten(after["paragraphs"]), F.flatten(only_in(old, new)["paragraphs"])),
        lambda added: numbers(after, added)))
