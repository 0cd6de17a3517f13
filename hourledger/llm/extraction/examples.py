"""The default training data for the block classifier: a small table of labelled pages.

The pages are synthetic: common layouts filled with articles of varying structure. The classifier
only sees counts, so the words are dummy tokens. Uppercase placeholders in a layout belong to the
main text. Class names mimic real sites: boilerplate may have an explicit class, an ambiguous one or
none, and article sections may have ambiguous classes too. The classifier therefore often has to
rely on the counts.
"""

from __future__ import annotations

import re
from itertools import count
from random import Random

import pyarrow as pa

_LAYOUTS = (
    "<header>{label}<nav>{menu}</nav></header><article>{TOP}{TEXT}{tail}</article>{aside}{footer}",
    "<div>{prose}</div>{menu}<main><article>{TOP}{TEXT}{footer}"
    "</article><section {any}><h2>{label}</h2>{prose}{prose}</section></main>{legal}",
    "<div class='header'><h1>{label}</h1>{prose}</div><div class='post'>{H1}{insert}{TEXT}"
    "<form>{line}</form></div><div><h4>{label}</h4>{prose}</div><div>{links}</div>",
    "<article>{TOP}{TEXT}{CREDIT}{TEXT}{CREDIT}</article>",
    "<article>{menu}{TOP}{TEXT}{MISNAMED}{TEXT}{tail}</article>",
    "<article>{TOP}{TEXT}{aside}{TEXT}{tail}<div {plain}><article>{prose}</article></div></article>"
    "<article>{prose}</article>",
    "<article><section>{TEXT}</section><section {vague}>{TEXT}</section></article>{legal}",
    "<main><div>{line}</div><article>{TOP}{TEXT}{CREDIT}</article><div>{prose}</div></main>",
    "<main>{H1}{TEXT}{comments}</main><article><h3>{label}</h3>{prose}</article>",
    "{menu}<article>{H1}<div {vague}>{TEXT}</div><div {vague}>{TEXT}</div>{tail}</article>",
    "<nav>{links}</nav><article>{H1}{PROSE}{MISNAMED}{PROSE}{PART}</article>",
    "<article>{TOP}{TEXT}{PART}{tail}{aside}</article>{legal}",
    "<div {any}>{prose}</div><article>{TOP}{TEXT}{CREDIT}{comments}</article>{footer}",
    "<article>{H1}{BARE}{CREDIT}{BARE}{H2}{BARE}{tail}</article>{menu}",
    "<article>{TOP}{TEXT}{BOX}</article>{tail}",
    "<div><h1>{label}</h1></div>{menu}<div>{H2}{TEXT}{tail}</div><div>{links}</div>{legal}",
    "<table><tr><td>{links}</td></tr><tr><td>{menu}</td><td>{H1}{TEXT}</td></tr>"
    "<tr><td>{line}</td></tr></table>",
    "<header><h1>{label}</h1></header><div {any}>{prose}</div><nav>{menu}</nav>{H1}{TEXT}"
    "<div {plain}>{prose}{prose}</div>{aside}{footer}",
    "<div>{label}</div>{menu}{H1}{TEXT}{tail}<p>© {line}</p>",
    "<div>{prose}</div><div>{menu}</div><div>{H1}{TEXT}{MISNAMED}{PROSE}</div>"
    "<div><h3>{label}</h3><div>{prose}</div><div>{prose}</div></div>{legal}",
    "{menu}{TEXT}<p>© {line}</p>{menu}",
    "<header><p>{label}<p>{line}</header><p>{links}</p>{H1}{TEXT}<p>© {line}</p>",
    "{insert}{H1}{TEXT}{tail}<p>© {line}</p>",
    "{TEXT}",
    "{menu}{H1}{TEXT}{menu}",
    "<header><h1>{label}</h1></header><div {vague}>{H2}{TEXT}{PROSE}{tail}</div>"
    "<div {vague}><h4>{label}</h4>{menu}</div><div {vague}><h4>{label}</h4><p>{line}</p></div>",
    "<form>{menu}<div>{H1}<div>{BARE}{BARE}{BARE}</div>{comments}</div>{legal}</form>",
    "<div {plain}><div>{H1}{BOX}{BOX}{BOX}{aside}</div><div {any}>{prose}</div></div>",
    "<div>{links}</div><div>{H1}{TEXT}{PART}</div>{menu}",
    "{menu}<div>{H1}{DIV}{DIV}{H2}{DIV}{DIV}<div {plain}>{prose}{prose}</div></div>{aside}",
    "<article>{H1}{DIV}{DIV}{DIV}<div {plain}>{line}</div>{DIV}</article>{footer}",
    "<nav>{menu}</nav>{aside}<footer>{prose}</footer>",
    "{menu}<div>{H1}{TEXT}<p>{LONG} © {LONG}</p>{TEXT}</div>{legal}",
    "<article>{H1}<div>{LONG} {LONG}</div>{PROSE}{TEXT}{TEXT}</article>{legal}",
    "<div>{H1}{TEXT}{TEXT}<div {vague}>{LONG} {LONG}</div>{TEXT}</div>{footer}",
)
_PAGES_PER_LAYOUT = 24
_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)\}")

# The possible expansions of each placeholder, applied recursively until none remain.
_FRAGMENT_TEMPLATES = {
    "H1": [
        *["<h1>{TITLE}</h1>"] * 4,
        "<h1><a href='/'>{TITLE}</a></h1>",
        "<div {vague}><h1>{TITLE}</h1></div>",
    ],
    "TOP": [
        "{H1}",
        "<header>{H1}<p>{line}</p></header>",
        "<header>{H1}{label}</header>",
    ],
    "H2": ["<h2>{SHORT}</h2>"] * 3 + ["<div {vague}><h2>{SHORT}</h2></div>"],
    "TEXT": ["{PROSE}" + "{BLOCK}" * num_blocks for num_blocks in range(7)],
    "BLOCK": [
        *["{PROSE}"] * 8,
        *["<p>{LONG} <a href='/'>{SHORT}</a></p>", "<p>{SHORT}</p>"] * 2,
        *["{H2}{PROSE}", "{insert}{PROSE}", "{insert}{PROSE}"] * 2,
        "{BOX}",
        "{BARE}",
        "{MISNAMED}{PROSE}",
        "<p {vague}>{LONG}</p>",
        "<p>{SHORT} <a href='/'>{TITLE}</a></p>",
        "<div><pre>{TITLE}</pre></div>",
        "{H2}<ul><li>{SHORT}<li>{TITLE}<li>{SHORT}</ul>",
        "<blockquote><p>{TITLE}</p></blockquote>",
        "<table><tr><td>{SHORT}<td>{SHORT}</table>",
    ],
    "PROSE": ["<p>{LONG}</p>"],
    "PART": [
        "<section {vague}>{H2}{TEXT}</section>",
        "<div {vague}>{PROSE}{TEXT}</div>",
        "{BOX}",
    ],
    "MISNAMED": [
        "<div {plain}>{PROSE}{PROSE}{PROSE}</div>",
        "<p {plain}>{LONG} {LONG} {LONG}</p>",
    ],
    "BOX": ["<div {vague}>{PROSE}</div>"],
    "DIV": ["<div {vague}>{LONG}</div>"] * 3 + ["<div>{SHORT}</div>"],
    "BARE": ["{LONG}<br><br>", "{LONG}<br><br>", "{SHORT}<br><br>"],
    "CREDIT": ["<p><a href='/'>{SHORT}</a></p>", "<p>{TITLE} ©</p>", "<p>{LONG} ©</p>"],
    "prose": ["<p>{long}</p>"],
    "legal": ["<div>© {line}</div>", "<p>{line}</p>", ""],
    "footer": ["<footer>{line}</footer>", "<footer>{prose}</footer>", ""],
    "links": [" | ".join(["{link}"] * num_links) for num_links in range(2, 7)],
    "menu": [f"<ul>{'<li>{link}' * num_links}</ul>" for num_links in range(2, 6)],
    "link": [
        "<a href='/'>{label}</a>",
        "<a href='/'>{label}</a>",
        "<a href='/'>{line}</a>",
    ],
    "insert": [
        "<div {any}>{line}</div>",
        "<div {any}>{line} {line}</div>",
        *["<div {any}><p>{label} {label}</p></div>"] * 2,
        "<div {plain}><p>{line} {line}</p></div>",
        "<div {plain}><h3>{label}</h3><p>{line} {line}</p></div>",
        "<div {plain}>{long}</div>",
        "<p {plain}>{line}</p>",
        "<p {marked}>{label}</p>",
        "<div {vague}><h3>{label}</h3>{menu}</div>",
        "{aside}",
    ],
    "tail": [
        "",
        *["<p {marked}>{short}</p>", "{menu}"] * 2,
        "<div {vague}>{links}</div>",
        "<div {vague}>{label}</div>",
        "<div {vague}><h3>{label}</h3>{menu}</div>",
        "<div {plain}>{prose}</div>",
        "<div {plain}><h2>{label}</h2>" + "{prose}" * 7 + "</div>",
        "{comments}",
    ],
    "aside": [
        "<aside>{prose}</aside>",
        "<aside><h3>{label}</h3>{prose}{prose}</aside>",
        "<aside><h3>{label}</h3>{menu}</aside>",
    ],
    "comments": [
        f"<section {{any}}>{heading}{comment * num_comments}</section>"
        for heading in ("", "<h3>{label}</h3>")
        for comment in ("<div><p>{label}</p>{prose}</div>", "<div>{prose}</div>")
        for num_comments in (2, 3)
    ],
    "plain": ["class='promo'"],
    "vague": ["class='widget'", ""],
    "marked": ["{plain}", "class='widget'"],
    "any": ["{plain}", "class='widget'", ""],
}
# The minimum and maximum word count for each text type.
_WORD_COUNT_RANGES = {
    "label": (1, 4),
    "short": (1, 8),
    "title": (1, 14),
    "line": (4, 14),
    "long": (9, 120),
}


def generate_labelled_pages() -> pa.Table:
    """Generate a deterministic table of ``html``, its main ``text`` and its ``layout`` index."""
    generator = _PageGenerator()
    pages = [
        generator.page(layout) | {"layout": layout_idx}
        for layout_idx, layout in enumerate(_LAYOUTS)
        for _ in range(_PAGES_PER_LAYOUT)
    ]
    return pa.Table.from_pylist(pages)


class _PageGenerator:
    def __init__(self):
        self._random, self._numbers = Random(0), count()
        self._main_words: set[str] = set()

    def page(self, layout: str) -> dict[str, str]:
        html = _PLACEHOLDER_PATTERN.sub(self._filled, layout)
        lines = re.split("<[^>]*>", re.sub("</?a( [^>]*)?>", "", html))
        main_lines = [
            line for line in lines if line.partition(" ")[0] in self._main_words
        ]
        return {"html": html, "text": "\n".join(main_lines)}

    def _filled(self, placeholder: re.Match[str]) -> str:
        name = placeholder[1]
        if name in _FRAGMENT_TEMPLATES:
            return _PLACEHOLDER_PATTERN.sub(
                self._filled, self._random.choice(_FRAGMENT_TEMPLATES[name])
            )
        word, (min_words, max_words) = (
            f"w{next(self._numbers)}",
            _WORD_COUNT_RANGES[name.lower()],
        )
        if name.isupper():
            self._main_words.add(word)
        # Sample the length log-uniformly, so that shorter texts are more common.
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._random.random())
        )
