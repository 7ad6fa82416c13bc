"""Made-up web pages that show which parts belong to an article, to fit the page model on.

They imitate how sites are commonly laid out: with or without telling element names, with
class names in the usual words, with boilerplate around and inside the article.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN_NAMES = ["content", "main", "article", "post", "entry", "story", "text", "body", "page-content", "post-body", "entry-content", "article-body"]
# Words of class names and ids for each kind of boilerplate, with the elements that carry it.
BOILERPLATE = {
    "menu": (["nav", "ul", "div"], ["nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "tabs", "toc"]),
    "header": (["header", "div"], ["header", "masthead", "topbar", "branding", "logo", "site-header"]),
    "footer": (["footer", "div"], ["footer", "copyright", "site-footer", "legal", "bottom", "colophon"]),
    "sidebar": (["aside", "div"], ["sidebar", "side", "widget", "related", "recommended", "trending", "popular"]),
    "notice": (["div", "section"], ["cookie", "consent", "notice", "banner", "popup", "modal", "alert", "gdpr"]),
    "advert": (["div", "aside"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor"]),
    "form": (["form", "div"], ["form", "newsletter", "subscribe", "signup", "login", "search", "contact"]),
    "comments": (["section", "div", "ol"], ["comments", "comment", "replies", "discussion", "respond", "disqus", "comment-list"]),
    "share": (["div", "ul"], ["share", "social", "sharing", "follow", "tags", "meta-links"]),
}
BEFORE, INSIDE = ["header", "menu", "notice", "advert", "form", "menu"], ["advert", "share", "sidebar", "form"]
AFTER = ["share", "comments", "sidebar", "form", "advert", "footer", "menu", "notice"]


def pages(count: int, seed: int = 11) -> Iterator[str]:
    """Pages whose article text is made of the word ``yes``, and all other text of ``no``."""
    rng = random.Random(seed)
    for _ in range(count):
        yield _page(rng)


def _sentences(rng: random.Random, word: str, count: int) -> str:
    return " ".join(" ".join([word] * rng.randint(3, 18)) + rng.choice("....,!?") for _ in range(count))


def _named(rng: random.Random, tags: list[str], names: list[str], inner: str, plain: float = 0.25) -> str:
    tag = rng.choice(tags)
    if tag not in ("div", "ul", "ol", "section") and rng.random() < 0.5 or rng.random() < plain:
        return f"<{tag}>{inner}</{tag}>"
    name = rng.choice(names) + rng.choice(["", "", "-wrap", " box", "-1", " clearfix"])
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{name}">{inner}</{tag}>'


def _boilerplate(rng: random.Random, kind: str) -> str:
    tags, names = BOILERPLATE[kind]
    links = "".join(f'<li><a href="/x">{" ".join(["no"] * rng.randint(1, 4))}</a></li>' for _ in range(rng.randint(2, 9)))
    if kind in ("menu", "share"):
        inner = f"<ul>{links}</ul>"
    elif kind == "comments":
        inner = "".join(f'<div class="{rng.choice(["comment", "reply", "comment-body"])}"><b>no</b><p>{_sentences(rng, "no", rng.randint(1, 5))}</p></div>'
                        for _ in range(rng.randint(1, 6)))
    elif kind == "form":
        inner = f'<label>no no</label><input name="q"><p>{_sentences(rng, "no", 1)}</p><button>no</button>'
    elif kind == "sidebar":
        inner = "<h3>no no</h3>" + rng.choice([f"<ul>{links}</ul>", f"<p>{_sentences(rng, 'no', rng.randint(1, 4))}</p>"])
    else:
        text = _sentences(rng, "no", rng.randint(1, 3))
        inner = rng.choice([text, f"<p>{text}</p>", f'{text} <a href="/x">no no</a>'])
    plain = 0.05 if kind in ("comments", "notice", "advert") else 0.25
    return _named(rng, tags, names, inner, plain)


def _article(rng: random.Random) -> str:
    parts = [f"<{h}>{' '.join(['yes'] * rng.randint(2, 12))}</{h}>" for h in [rng.choice(["h1", "h1", "h2"])] if rng.random() < 0.9]
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        text = _sentences(rng, "yes", rng.choice([1, 1, 2, 4, 7]))
        parts.append(rng.choices([
            f"<p>{text}</p>", f"<p><b>{text}<br>", f'<p>{text} <a href="/y">yes yes</a> {text}</p>', f"<blockquote><p>{text}</p></blockquote>",
            f"<ul><li>{text}</li><li>yes yes yes</li></ul>", f"<h2>yes yes</h2><p>{text}</p>", f"<div>{text}</div>", f"<pre>{text}</pre>", "<p>yes.</p>",
            f"<table><tr><td>yes</td><td>{text}</td></tr></table>", f"<figure><figcaption>{text}</figcaption></figure>",
        ], [12, 4, 3, 1, 1, 2, 1, 0.5, 3, 0.5, 0.5])[0])
        if rng.random() < 0.06:
            parts.append(_boilerplate(rng, rng.choice(INSIDE)))
    if rng.random() < 0.12:
        return "".join(parts)
    return _named(rng, ["article", "article", "main", "div", "section"], MAIN_NAMES, "".join(parts), 0.15)


def _page(rng: random.Random) -> str:
    before = [_boilerplate(rng, k) for k in BEFORE if rng.random() < 0.45]
    after = [_boilerplate(rng, k) for k in AFTER if rng.random() < 0.4]
    middle = _article(rng)
    if rng.random() < 0.3:
        middle = _named(rng, ["div", "main", "section"], ["wrapper", "container", "layout", "row", *MAIN_NAMES],
                        middle + (_boilerplate(rng, rng.choice(["sidebar", "comments"])) if rng.random() < 0.6 else ""))
    return f"<html><head><title>no</title></head><body>{''.join(before)}{middle}{''.join(after)}</body></html>"
