"""Main text of web pages by deducing each site's template.

Pages of one host come from one template, whose tags keep occurring together
while content varies. For every kind of tag (its name, marking attributes and
the tags around it) the counts in the host's pages form an occurrence vector.
Tags with equal vectors form an equivalence class; classes of several tags that
occur in most pages make up the template, nested as their tags are. Each
container of the template is a slot. The main text is read from the innermost
slot that holds nearly all text of the host, or from its article element, without the slots
for navigation, adverts and the like, which their tags' names tell. A form, or an
element with such a name, counts as main text all the same where it is wrapped
around a page's text.

Occurrence vectors are never gathered: the sum of a hash per page, times the
count in it, is equal for equal vectors, and adds up in any order.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import with_fields
from crashlens.llm.words import text_slices
from crashlens.session import stored

#: A template tag occurs in at least this share of a host's pages.
SUPPORT = 0.5
#: Smallest number of tags in a class.
CLASS_TAGS = 2
#: Share of a host's text that its main slot holds, at least.
SLOT_SHARE = 0.9
#: Text beside a wrapper, as a share of the text inside it, at most.
BESIDE_SHARE = 0.1
#: Elements that can be the main slot, and those that are named after it.
CONTAINERS = frozenset("article main section div td body center".split())
NAMED = frozenset(("article", "main"))

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that are never main text.
NOISE = frozenset("script style noscript template head title nav header footer aside button "
                  "select textarea iframe svg canvas dialog menu object noembed noframes".split())
#: Elements that do not start a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd "
                   "label mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
                   "wbr".split())
#: Words in class, id or role attributes that mark what is not main text.
_NOISE_WORDS = (
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|"
    r"nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|aside|complementary|"
    r"contentinfo|related|recommended|share|sharing|social|comments?|commentlist|respond|disqus|"
    r"replies|cookies?|consent|notice|alert|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"search|pagination|pager|widget|toolbar|skip)")
NOISE_NAMES = re.compile(rf"(?:^|[\s_-]){_NOISE_WORDS}(?=$|[\s_-]|\d)", re.I)
#: Ids are often made from headings, so all of their words must say so.
NOISE_IDS = re.compile(
    rf"(?:(?:{_NOISE_WORDS}|area|bar|block|bottom|box|container|form|left|links|list|posts|right|"
    r"section|top|wrap|wrapper)[\s_-]*\d*[\s_-]*)+", re.I)
#: Headers of the text itself rather than of the site.
TEXT_HEADERS = re.compile(r"\b(?:article|chapter|content|entry|page|post|section|story)[_-]+header\b",
                          re.I)
#: Elements whose names say nothing about their part on the page.
UNNAMED = frozenset("html body main article p h1 h2 h3 h4 h5 h6 blockquote pre table figure".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                    r"|<[!?][^>]*>|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?",
                    re.I)
_LINK = re.compile(r">a(?=[\[>]|$)")
_DIGITS = re.compile(r"\d+")
_QUOTES = "\"'"
#: Elements that an opening tag of the key ends if they are still open.
_PARAGRAPH = {"p"}
_ENDS = {"li": {"li", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"},
         "body": {"head"}}


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(
        url, r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def page_tokens(source: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, path, text)`` of a page in order, with kinds ``open``, ``close`` and ``text``.

    A path names the open elements with their marking attributes, outermost
    first. An end tag that matches nothing is skipped; elements left open end
    with the page; comments and declarations are no tokens.
    """
    opened: list[tuple[str, str]] = []
    at, last_end = 0, source.rfind(">")
    while at < len(source):
        if at > last_end and not source.startswith("<!--", at):
            # No tag can end any more; looking for its end from every sign would take forever.
            upto = source.find("<!--", at)
            upto = len(source) if upto < 0 else upto
            yield "text", opened[-1][1] if opened else "", source[at:upto]
            at = upto
            continue
        found = _TOKEN.match(source, at)
        at = found.end()
        name = (found[2] or "").lower()
        if not name:
            if not found[0].startswith(("<!", "<?")):
                yield "text", opened[-1][1] if opened else "", found[0]
            continue
        if found[1]:
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] == name:
                    yield "close", opened[k][1], ""
                    del opened[k:]
                    break
            continue
        if name not in INLINE:
            ends = _ENDS.get(name, _PARAGRAPH)
            for k in range(len(opened) - 1, -1, -1):
                if opened[k][0] in ends:
                    del opened[k:]
                elif opened[k][0] not in INLINE and opened[k][0] != "p":
                    break
        marks = " ".join(f"{a.lower()}={(b or a).strip(_QUOTES).lower()}"
                         for a, b in _NAMES.findall(found[3])) if found[3] else ""
        path = f"{opened[-1][1] if opened else ''}>{name}"
        if marks:
            path += f"[{_DIGITS.sub('0', marks).replace('>', '')}]"
        yield "open", path, ""
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}[^>]*>|\Z", re.I).search(source, at)
            yield "text", path, source[at:end.start()]
            at = end.end()
        elif name not in VOID:
            opened.append((name, path))


@functools.lru_cache(maxsize=100_000)
def element(path: str) -> str:
    """The name of a path's innermost element."""
    return path.rsplit(">", 1)[-1].partition("[")[0]


@functools.lru_cache(maxsize=100_000)
def noise_names(path: str) -> tuple[str, ...] | None:
    """The forms and elements named like noise on a path, outermost first.

    None if an element on the path never holds main text.
    """
    if not path:
        return ()
    outer, _, own = path.rpartition(">")
    found = noise_names(outer)
    if found is None:
        return None
    name, _, marks = own.partition("[")
    if name in NOISE and not (name == "header" and re.search(r">(article|main)\b", path)):
        return None
    if name in NOISE:
        return found
    for mark in marks.rstrip("]").split(" "):
        if mark.startswith("hidden") or mark == "aria-hidden=true":
            return None
    return (*found, path) if name == "form" or named_like_noise(name, marks.rstrip("]")) else found


def named_like_noise(name: str, marks: str) -> bool:
    """Whether the class, role or id of an element says that it is no main text."""
    if name in UNNAMED or name in INLINE:
        return False
    values = dict.fromkeys(("class", "role", "id"), "")
    for kind, value in re.findall(r"\b(class|role|id)=(.*?)(?= (?:class|role|id|hidden|aria-hidden)\b|$)",
                                  marks):
        values[kind] = value
    classes = TEXT_HEADERS.sub(" ", values["class"])
    return bool(NOISE_NAMES.search(f"{classes} {values['role']}")
                or NOISE_NAMES.search(values["id"]) and NOISE_IDS.fullmatch(values["id"]))


def is_noise(path: str, wrapper: str = "") -> bool:
    """Whether an element on the path, outside of the page's wrapper, says it holds no main text."""
    names = noise_names(path)
    return names is None or bool(names) and not f"{wrapper}>".startswith(f"{names[-1]}>")


def page_wrapper(tokens: list[tuple[str, str, str]]) -> str:
    """The innermost form or element named like noise that is wrapped around a page's text.

    It occurs once, holds most of the text, and next to nothing stands beside it.
    Links do not count as text, as menus consist of them. Empty if there is none.
    """
    opened, sizes = Counter(), Counter()
    for kind, path, text in tokens:
        names = noise_names(path)
        if kind == "open" and names and names[-1] == path:
            opened[names] += 1
        elif kind == "text" and names is not None and not _LINK.search(path):
            sizes[names] += len(text.strip())
    within, found = Counter(), ()
    for names, size in sizes.items():
        for k in range(len(names) + 1):
            within[names[:k]] += size
    for names, times in opened.items():
        inside = within[names]
        if times == 1 and inside and 2 * inside >= within[()] and len(names) > len(found):
            beside = sum(sizes[names[:k]] for k in range(len(names)))
            if beside <= BESIDE_SHARE * inside:
                found = names
    return found[-1] if found else ""


def page_text(source: str, slot: str = "") -> str:
    """The text of a page's blocks inside a slot, one line each, without what is noise.

    Character references are decoded and white space becomes single spaces. If
    the page lacks the slot, all of its blocks count.
    """
    lines, words, inside = [], [], False
    everything = []
    tokens = list(page_tokens(source))
    wrapper = page_wrapper(tokens)
    for kind, path, text in tokens:
        if kind == "text":
            if not is_noise(path, wrapper):
                words.append(text)
                inside = inside or path == slot or path.startswith(slot + ">")
        elif element(path) == "br":
            words.append(" ")
        elif element(path) not in INLINE and words:
            everything.append((inside, "".join(words)))
            words, inside = [], False
    everything.append((inside, "".join(words)))
    found = any(i for i, _ in everything)
    for i, block in everything:
        line = " ".join(html.unescape(block).split())
        if line and (i or not found):
            lines.append(line)
    return "\n".join(lines)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed occurrence vectors and text sizes of each host's paths, per batch."""
    for batch in batches:
        total: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0])
        for number, host, source in zip(*(batch[c].to_pylist() for c in ("key", "host", "html"))):
            counts, sizes = Counter([""]), Counter()
            tokens = list(page_tokens(source or ""))
            wrapper = page_wrapper(tokens)
            for kind, path, text in tokens:
                if kind == "open":
                    counts[path] += 1
                elif kind == "text" and not is_noise(path, wrapper):
                    sizes[path] += len(text.strip())
            for path, size in list(sizes.items()):
                while path:
                    path = path.rpartition(">")[0]
                    sizes[path] += size
            for path, count in counts.items():
                entry = total[host, path]
                entry[0] += number * count
                entry[1] += 1
                entry[2] += sizes[path]
        rows = [(host, path, Decimal(v), n, size) for (host, path), (v, n, size) in total.items()]
        kinds = (pa.string(), pa.string(), pa.decimal128(38, 0), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 5, kinds)],
            names=["host", "path", "vector", "pages", "chars"])


def main_slot(tags: list[dict]) -> str:
    """The slot of a host's template that holds its main text; empty for the whole page.

    ``tags`` are template tags with ``path`` and ``chars``, the text inside them
    that is not noise.
    """
    total = max((t["chars"] for t in tags), default=0)
    slots = [t for t in tags if element(t["path"]) in CONTAINERS and t["chars"]]
    named = [t for t in slots if element(t["path"]) in NAMED and 2 * t["chars"] >= total]
    full = named or [t for t in slots if t["chars"] >= SLOT_SHARE * total]
    return max(full, key=lambda t: (t["path"].count(">"), t["chars"], t["path"]),
               default={"path": ""})["path"]


def deduce_slots(pages: DataFrame) -> DataFrame:
    """``(host, slot)`` from the ``url`` and ``html`` of all pages of each host."""
    keyed = pages.select(F.pmod(F.xxhash64("url", "html"), F.lit(1 << 48)).alias("key"),
                         host_of(F.col("url")).alias("host"), "html")
    paths = stored(keyed.mapInArrow(
        _occurrences, "host string, path string, vector decimal(38,0), pages long, chars long")
        .groupBy("host", "path").agg(F.sum("vector").cast("decimal(38,0)").alias("vector"),
                                     F.sum("pages").alias("pages"), F.sum("chars").alias("chars")),
        "pages")
    hosts = paths.where("path = ''").select("host", F.col("pages").alias("all_pages"))
    classes = paths.where("path <> ''").groupBy("host", "vector", "pages").agg(
        F.count(F.lit(1)).alias("tags"), F.collect_list(F.struct("path", "chars")).alias("members"))
    template = (classes.join(hosts, "host")
                .where((F.col("tags") >= CLASS_TAGS) & (F.col("pages") >= SUPPORT
                                                       * F.col("all_pages")))
                .groupBy("host").agg(F.flatten(F.collect_list("members")).alias("tags")))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = [main_slot(tags) for tags in batch["tags"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(slots, pa.string())],
                                             names=["host", "slot"])

    return template.mapInArrow(choose, "host string, slot string")


def extract_pages(pages: DataFrame) -> DataFrame:
    """Adds ``text``, the main text of every page, to ``url`` and ``html``.

    Blocks are joined by line feeds in page order. NULL and empty pages have an
    empty text; pages without a host share one template. Columns are kept, except
    one named ``text``, which is replaced.
    """
    pages = pages.drop("text")
    names = pages.columns
    slots = deduce_slots(pages).withColumnRenamed("host", "__host").withColumnRenamed(
        "slot", "__slot")
    joined = pages.join(slots, host_of(F.col("url")) == F.col("__host"), "left").drop("__host")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = [page_text(source or "", slot or "") for source, slot in zip(
                    part["html"].to_pylist(), part["__slot"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part[n] for n in names] + [pa.array(texts, pa.string())],
                    names=[*names, "text"])

    return joined.mapInArrow(extract, with_fields(pages.schema, "text string"))
