"""Made-up page layouts with known main text, to train the block labeller on.

Layouts mix semantic elements, class names and bare containers, so that the
labeller learns from a block's surroundings as well as from its own tags.
"""

from __future__ import annotations

import random

SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo ar en il os un th st".split()
CONTENT = "content post article-body entry main story text page-content body-copy".split()
OTHER = {
    "menu": ("nav", "nav menu navbar main-menu breadcrumb topnav links"),
    "head": ("header", "header masthead site-header top logo branding"),
    "foot": ("footer", "footer site-footer copyright bottom legal"),
    "side": ("aside", "sidebar widget related recommended popular tags share social"),
    "advert": ("div", "ad ads advert banner sponsored promo"),
    "notice": ("div", "notice cookie-notice alert consent gdpr popup message"),
    "form": ("form", "form login search newsletter subscribe signup contact-form"),
    "comments": ("section", "comments comment-list reader-comments discussion replies responses"),
}


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    if rng.random() < 0.05:
        words = words[:1] * len(words)
    return " ".join(words).capitalize() + rng.choice([".", ".", ".", "", "!", " &amp; more"])


def _other(rng: random.Random, kind: str) -> tuple[str, int]:
    """Markup that is not main text, and its number of text blocks."""
    tag, names = OTHER[kind]
    named = rng.random() < 0.75 or tag in ("div", "section")
    tag = tag if rng.random() < 0.6 else "div"
    attribute = f' {rng.choice(["class", "class", "id"])}="{rng.choice(names.split())}"' if named or tag == "div" else ""
    if kind == "menu" or kind == "side" and rng.random() < 0.6:
        n = rng.randint(2, 9)
        inner = "<ul>" + "".join(f'<li><a href="/x">{_words(rng, 1, 2)}</a></li>' for _ in range(n)) + "</ul>"
    elif kind == "comments":
        n = rng.randint(1, 6)
        inner = "".join(f"<{t}>{_words(rng, 2, 60)}</{t}>" for t in rng.choices(["p", "div", "li"], k=n))
    elif kind == "form":
        n = rng.randint(1, 3)
        inner = "".join(f"<label>{_words(rng, 1, 4)}</label><input name=q><br><div></div>" for _ in range(n))
    elif rng.random() < 0.5:
        n, inner = 1, rng.choice(["", "&copy; "]) + _words(rng, 1, 25)
    else:
        n = rng.randint(1, 4)
        inner = "".join(f"<p>{_words(rng, 1, 25)}</p>" for _ in range(n))
    return f"<{tag}{attribute}>{inner}</{tag}>", n


def _article(rng: random.Random) -> tuple[str, int]:
    parts = [f"<h1>{_words(rng, 1, 10)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.randint(1, 14)):
        kind = rng.random()
        text = _words(rng, 1, rng.choice([4, 30, 120]))
        if kind < 0.75:
            parts.append(rng.choice([f"<p>{text}</p>", f"<p>{text}</p>", f"<p><b>{text}<br>", f"<div>{text}</div>"]))
        elif kind < 0.85:
            parts.append(f"<h{rng.randint(2, 4)}>{text}</h2>")
        elif kind < 0.95:
            parts.append(f"<ul><li>{text}</li></ul>")
        else:
            parts.append(f"<blockquote>{text}</blockquote>")
    tag = rng.choice(["article", "article", "main", "div", "section"])
    attribute = f' class="{rng.choice(CONTENT)}"' if tag in ("div", "section") or rng.random() < 0.3 else ""
    return f"<{tag}{attribute}>{''.join(parts)}</{tag}>", len(parts)


def page(rng: random.Random) -> tuple[str, list[int]]:
    """A page and for each of its text blocks whether it is main text."""
    before = rng.sample(["menu", "head", "advert", "notice", "side", "form"], rng.randint(0, 4))
    after = rng.sample(["comments", "side", "advert", "form", "menu"], rng.randint(0, 3)) + ["foot"] * (rng.random() < 0.8)
    html, labels = [], []
    for kind in [*before, "article", *after]:
        markup, n = _article(rng) if kind == "article" else _other(rng, kind)
        html.append(markup)
        labels += [int(kind == "article")] * n
    body = "".join(html)
    if rng.random() < 0.4:
        body = f'<div class="{rng.choice(["wrapper", "container", "page", "site"])}">{body}</div>'
    return f"<html><head><title>x</title></head><body>{body}</body></html>", labels
