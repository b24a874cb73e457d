"""Main text of web pages by wrappers learnt from each host's own pages.

A page is read as a stream of text slots, each named by the block elements
around it.  Repeated groups of slots fold into one.  The streams of a host are
aligned one after the other, the most frequent first: what both have stays,
what only one has becomes optional.  The result is a regular expression
without unions, the host's wrapper.  Beside it stand figures from all pages of
the host: how much text a slot holds, how much of it is links, and whether it
reads the same on pages that otherwise differ.

A page fills some of the wrapper's slots.  Among these, the main region is the
innermost element that holds most of the text outside menus, headers, footers,
sidebars, notices, adverts, forms and comments.  A page's text is that of the
slots in this region, so pages of different templates on one host each have
their own.  Text that never changes belongs to the page frame only where no
element sets the main text apart.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import join_summary, written

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|head|select|textarea|button|iframe|object)\b(?:[^>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = set("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track".split())
# Elements that a new element of the same group closes.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
BLOCKS = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
SCOPES = set("article aside body div footer form header html main nav ol section table td th ul".split())

CHROME_TAGS = set("nav header footer aside form menu dialog".split())
CHROME_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav(?:bar|igation)?|menu|breadcrumbs?|header|footer|masthead|side-?bar|widgets?|comments?|disqus|respond|replies|reply|cookies?|consent|notices?|alerts?|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|toolbar|pagination|pager|complementary|contentinfo|search)(?=$|[\s_-])", re.I)

# Numbers in names tell pages and entries apart, not kinds of blocks.
NUMBER = re.compile(r"\d+")

# Share of the text outside chrome that the main region holds at least.
REGION_SHARE = 0.8
# A slot that reads the same on so many different pages of a host is fixed.
SAME_PAGES = 5
STREAM_PARTS = 32
SLOT = ">"
# Path of text outside all elements.
TOP = "page"


def slots(page: str | None) -> list[tuple[str, str, int]]:
    """Path, text and length of the linked text of every block, in page
    order.  White space inside a block becomes one space; empty ones go."""
    page = page or ""
    stack: list[tuple[str, str]] = []
    out: list[tuple[str, str, int]] = []
    parts: list[str] = []
    links, linked = 0, False

    def flush() -> None:
        nonlocal links
        text = " ".join("".join(parts).split())
        if text:
            out.append((SLOT.join(name for _, name in stack) or TOP, text, links))
        parts.clear()
        links = 0

    def add(text: str) -> None:
        nonlocal links
        if text:
            text = html.unescape(text)
            parts.append(text)
            links += len(text) if linked else 0

    at = 0
    for token in TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            if token[1]:
                flush()
            continue
        if tag in INLINE:
            if tag == "a":
                linked = not token[2]
            continue
        flush()
        if tag in VOID:
            continue
        if token[2]:
            if any(t == tag for t, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        shut = CLOSES.get(tag) or ({"p"} if tag in BLOCKS else set())
        for i in range(len(stack) - 1, -1, -1):
            if stack[i][0] in shut:
                del stack[i:]
            elif stack[i][0] in SCOPES:
                break
        names = " ".join(a or b or c for _, a, b, c in ATTRIBUTE.findall(token[4])) if token[4] else ""
        # One line, and free of the signs that wrappers are written with.
        names = " ".join(NUMBER.sub("0", names).replace(SLOT, " ").replace("?", " ").split())
        stack.append((tag, f"{tag}.{names}" if names else tag))
    add(page[at:])
    flush()
    return out


def folded(stream: list[str]) -> list[str]:
    """``stream`` with adjacent repetitions of a group of up to four slots reduced to one."""
    out: list[str] = []
    for slot in stream:
        out.append(slot)
        for n in range(1, 5):
            if len(out) >= 2 * n and out[-n:] == out[-2 * n:-n]:
                del out[-n:]
                break
    return out


def aligned(wrapper: list[tuple[str, bool]], other: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """Both expressions in one: slots that only one has, or that one has as
    optional, are optional.  Entries are a slot and whether it is optional."""
    out: list[tuple[str, bool]] = []
    for kind, a, b, c, d in SequenceMatcher(None, [s for s, _ in wrapper], [s for s, _ in other], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [(s, x or y) for (s, x), (_, y) in zip(wrapper[a:b], other[c:d])]
        else:
            out += [(s, True) for s, _ in wrapper[a:b] + other[c:d]]
    kept = folded([s for s, _ in out])
    if len(kept) == len(out):
        return out
    must = {s for s, optional in out if not optional}
    return [(s, s not in must) for s in kept]


@lru_cache(1 << 16)
def is_chrome(path: str) -> bool:
    """Whether a block belongs to the page's frame.  What holds the whole page
    does not: ``<html>``, ``<body>``, and a form around further containers right below."""
    elements = [e.partition(".")[::2] for e in path.split(SLOT)]
    for i, (tag, names) in enumerate(elements):
        if tag in ("html", "body"):
            continue
        around = tag == "form" and elements[i - 1][0] in ("html", "body", "form") and len(elements) > i + 2
        if tag in CHROME_TAGS and not around or names and CHROME_NAMES.search(names):
            return True
    return False


def in_article(path: str) -> bool:
    return not {"article", "main"}.isdisjoint(e.partition(".")[0] for e in path.split(SLOT))


def main_slots(own: dict[str, float], fixed: set[str]) -> set[str]:
    """Paths that make up the main text, of those that a page fills outside
    its chrome.  ``own`` has the usual length of their text; ``fixed`` are
    those that read the same on different pages."""
    elements = [p.split(SLOT) for p in own]
    article = {p for p in own if in_article(p)}
    frame = fixed - article
    if 2 * sum(own[p] for p in own if p in frame) >= sum(own.values()):
        # Too much for a frame: copies of one text look like this too.
        frame = set()
        if not article:
            return set(own)
    sizes = {p: 0 if p in frame else chars for p, chars in own.items()}
    total, depth = sum(sizes.values()), 0
    region: list[str] = []
    if article and 2 * sum(sizes[p] for p in article) >= total:
        return article
    while True:
        sums: dict[str, float] = {}
        for e in elements:
            if e[:depth] == region and len(e) > depth + 1:
                sums[e[depth]] = sums.get(e[depth], 0) + sizes[SLOT.join(e)]
        best = max(sums, key=sums.get, default="")
        if not best or sums[best] < REGION_SHARE * total:
            whole = not region or region[-1].partition(".")[0] in ("html", "body")
            return {SLOT.join(e) for e in elements if e[:depth] == region} - (frame if whole else set())
        region, depth = [*region, best], depth + 1


def host_of(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``wrapper`` (slots in order, ``?`` after optional ones) and
    ``own`` (a line for each slot outside the host's chrome: the usual length
    of its text, 1 if it is fixed, and its path), from all rows of ``host``
    and ``html``."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, streams = {}, {}
            for host, page in zip(batch["host"], batch["html"]):
                found = slots(page)
                stream = "\n".join(folded([p for p, _, _ in found]))
                streams[host, stream] = streams.get((host, stream), 0) + 1
                seen: dict[str, list] = {}
                for path, text, links in found:
                    x = seen.setdefault(path, [0, 0, []])
                    x[0] += len(text)
                    x[1] += links
                    x[2].append(text)
                # Copies of a text count as one page, whatever stands in their chrome.
                whole = xxhash.xxh3_64_intdigest("\n".join(t for p, t, _ in found if not is_chrome(p))) >> 1
                for path, (chars, links, texts) in seen.items():
                    digest = xxhash.xxh3_64_intdigest("\n".join(texts)) >> 1
                    x = rows.setdefault((host, path), [0, 0, 0, digest, digest, set()])
                    x[:5] = x[0] + 1, x[1] + chars, x[2] + links, min(x[3], digest), max(x[4], digest)
                    if len(x[5]) < SAME_PAGES:
                        x[5].add(whole)
            yield pd.DataFrame([(h, "", s, n, 0, 0, 0, 0, []) for (h, s), n in streams.items()] + [(h, p, "", *x[:5], list(x[5]) if x[3] == x[4] else []) for (h, p), x in rows.items()],
                               columns=["host", "path", "stream", "n", "chars", "links", "low", "high", "pages"])

    found = written(pages.mapInPandas(read, "host string, path string, stream string, n long, chars long, links long, low long, high long, pages array<long>")
                    .groupBy("host", "path", "stream").agg(*[F.sum(c).alias(c) for c in ("n", "chars", "links")], F.min("low").alias("low"), F.max("high").alias("high"),
                         F.size(F.array_distinct(F.flatten(F.collect_list("pages")))).alias("pages")), "page-slots")

    def infer(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper: list[tuple[str, bool]] = []
        for stream in rows.sort_values(["n", "stream"], ascending=[False, True])["stream"]:
            # An expression in the making carries its optional slots.
            other = [(s.removesuffix("?"), s.endswith("?")) for s in stream.split("\n") if s]
            wrapper = aligned(wrapper, other) if wrapper else other
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "stream": ["\n".join(s + "?" * optional for s, optional in wrapper)], "n": [int(rows["n"].sum())]})

    # A host's streams are aligned in parts first, so none is gathered whole.
    streams = found.filter("path = ''").select("host", "stream", "n", F.pmod(F.xxhash64("stream"), F.lit(STREAM_PARTS)).alias("part"))
    whole = streams.groupBy("host", "part").applyInPandas(infer, "host string, stream string, n long").groupBy("host").applyInPandas(infer, "host string, stream string, n long")
    figures = found.filter("path != ''").groupBy("host").agg(F.collect_list(F.struct("path", "n", "chars", "links", ((F.col("low") == F.col("high")) & (F.col("pages") >= SAME_PAGES)).alias("fixed"))).alias("slots"))

    @F.pandas_udf("string")
    def own(streams: pd.Series, figures: pd.Series) -> pd.Series:
        out = []
        for stream, rows in zip(streams, figures):
            known = {r["path"]: r for r in rows} if rows is not None else {}
            lines = []
            for path in dict.fromkeys(s.removesuffix("?") for s in stream.split("\n")):
                r = known.get(path)
                if r and not is_chrome(path) and (2 * r["links"] <= r["chars"] or in_article(path)):
                    lines.append(f"{r['chars'] / r['n']:.3f} {r['fixed']:d} {path}")
            out.append("\n".join(lines))
        return pd.Series(out, dtype=object)

    return whole.join(figures, "host", "left").select("host", F.col("stream").alias("wrapper"), own("stream", "slots").alias("own"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id``, ``url`` and main ``text`` of every page; null or empty pages
    have an empty text, and pages without a host share one wrapper."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host_of(F.col(url_col)).alias("host"))
    wrappers = host_wrappers(rows.select("host", "html")).select("host", "own")

    @F.pandas_udf("string")
    def text(pages: pd.Series, owns: pd.Series) -> pd.Series:
        hosts: dict[str, list[list[str]]] = {}
        mains: dict[tuple[str, frozenset[str]], set[str]] = {}
        out = []
        for page, own in zip(pages, owns):
            own = own or ""
            if own not in hosts:
                hosts[own] = [line.split(" ", 2) for line in own.split("\n") if line]
            found = slots(page)
            filled = frozenset(p for p, _, _ in found)
            main = mains.get((own, filled))
            if main is None:
                here = [x for x in hosts[own] if x[2] in filled]
                main = mains[own, filled] = main_slots({p: float(chars) for chars, _, p in here}, {p for _, fixed, p in here if fixed == "1"})
            out.append(" ".join(t for p, t, _ in found if p in main))
        return pd.Series(out, dtype=object)

    return join_summary(rows, wrappers, ["host"], "left", name="host-wrappers").select("id", "url", text("html", "own").alias("text"))
