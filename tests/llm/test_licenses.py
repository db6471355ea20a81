"""License notices are told apart by their exact wording."""

import random

from opsframe.llm import licenses

FOUND = {  # texts made up for the test around real notices
    "Some prose.\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "licensed under cc by 4.0": ["CC-BY-4.0"],
    "This work is licensed under the GNU General Public License, version 3.\nmore": ["GPL-3.0"],
    "x\nThis work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
    "Code: Licensed under the MIT License. Text: Licensed under CC BY 4.0.": ["MIT", "CC-BY-4.0"],
    "(c) 2020 A. Person\n" + licenses.PARAGRAPHS["MIT"].replace(", ", ",\n"): ["MIT"],
    licenses.PARAGRAPHS["GPL-3.0-or-later"].replace("program", "library"): ["GPL-3.0-or-later"],
    "A driving license costs 40 euros, and a fishing license is free.": [],
    "Licensed under the Apache License, Version 9.7.": [],
    "We redistribute food. Permission to use the pool is given.": [],
    "": [],
}


def test_notices(spark):
    known = licenses.templates()
    for text, expected in FOUND.items():
        assert [n["license"] for n in licenses.notices(text, known)] == expected, text
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*FOUND, None])] + [(None, "MIT License", "y")],
                                 "doc_id long, text string, license string")
    found = licenses.find_licenses(docs).collect()
    assert sorted((r.id, r.license) for r in found if r.id is not None) == sorted(
        (i, name) for i, names in enumerate(FOUND.values()) for name in names)
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_notices_inside_long_lines():
    known = licenses.templates()
    rng = random.Random(1)
    words = "the a of river under work terms license software public general stone version house by walks".split()
    for template in known:  # prose made up for the test
        before, after = (" ".join(rng.choices(words, k=2000)) for _ in range(2))
        found = licenses.notices(f"{before}. {template.text} {after}", known)
        assert [n["license"] for n in found] == [template.license], template.text


def test_every_template_confirms_itself():
    for template in licenses.templates():
        assert template.differences(template.text) == []
