"""Main text of web pages, with suffix arrays over the text of each host.

Pages are cut into blocks of text, and menus, notices, forms and comments are left
out. Among the other blocks, boilerplate is found by repetition: the token streams of
pages are put into suffix arrays, long substrings that occur on distinct pages of a host
are marked, and blocks that they cover are left out. A block inside an article goes only if it also stands in
page chrome of the host, like a notice that some pages show in their text.
"""

from __future__ import annotations

import hashlib
import html
import json
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.llm.text_rows import body

#: Repeated substrings count from this many tokens on; a power of two.
REPEATED = 8
#: A block goes if repeats cover at least this share of its tokens.
COVERED = 0.5
#: Bytes of html that share a suffix array, about.
TOGETHER = 8 << 20
#: Size of the hashes that groups of pages exchange.
BITS = 56

RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "math"}
CHROME = {"nav", "footer", "aside", "menu", "form", "dialog", "button", "select", "head"}
BLOCK = set(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name parts of a page beside its text.
#: "has-sidebar" or "no-comments" say what a page has and name no part of it.
CHROME_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?<!-with-)(?<!-no-)(?<!-has-)(?:ads?|advert(?:isement)?s?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav(?:bar|igation)?"
    r"|newsletter|notice|popup|promo|related|share|sidebar|social|sponsored|subscribe|toolbar|complementary|contentinfo)(?=$|[\s_-])",
    re.I,
)
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def blocks(page: str) -> list[tuple[str, bool, bool]]:
    """Text, whether inside an article, and whether inside page chrome, of each block in order.

    An article inside an element that only its name makes page chrome is a card in a
    sidebar if the page has an article elsewhere; else that element is the page's layout.
    """
    out: list[tuple[str, bool, bool, bool]] = []
    held: list[str] = []
    article = 0
    #: Name and depth of the outermost element of page chrome around the current place.
    chrome, depth = "", 0
    #: The same for an element around the current article that only its name makes page chrome.
    around = ("", 0)

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            out.append((text, article > 0, bool(chrome), bool(around[0])))

    at = 0
    while found := TAG.search(page, at):
        held.append(page[at : found.start()])
        at = found.end()
        ending, name, attributes = found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if name in RAW and not ending:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in BLOCK:
            close()
        elif name == "br":
            held.append(" ")
        if name in ("article", "main"):
            if ending:
                article = max(0, article - 1)
                if not article and around[0]:
                    (chrome, depth), around = around, ("", 0)
            elif not chrome or chrome in CHROME:
                # An article never lies in a menu or footer: that element was left open.
                article, chrome, depth = article + 1, "", 0
            elif not article:
                article, around, chrome, depth = 1, (chrome, depth), "", 0
        elif chrome:
            if name == chrome and name not in VOID:
                depth += -1 if ending else 1
                chrome = chrome if depth else ""
        elif not ending and name not in VOID and name not in ("body", "html"):
            named = any(CHROME_NAME.search(a or b or c) for a, b, c in NAMES.findall(attributes)) if attributes else False
            if name in CHROME or named or (name == "header" and not article):
                chrome, depth = name, 1
    held.append(page[at:])
    close()
    elsewhere = any(inside and not chrome and not named for _, inside, chrome, named in out)
    return [(text, inside, chrome or (named and elsewhere)) for text, inside, chrome, named in out]


def repeated_tokens(tokens: np.ndarray, pages: np.ndarray, length: int = REPEATED) -> np.ndarray:
    """Which tokens lie in a substring of at least ``length`` tokens that distinct pages share.

    The suffix array is sorted by its first ``length`` tokens through prefix
    doubling; neighbours of equal rank share that many tokens, and longer repeats are
    chains of them. Substrings that leave their page don't count.
    """
    n = len(tokens)
    if n < length:
        return np.zeros(n, bool)
    rank, width = np.unique(tokens, return_inverse=True)[1].astype(np.int64), 1
    while width < length:
        after = np.concatenate([rank[width:] + 1, np.zeros(width, np.int64)])
        rank, width = np.unique(rank * (n + 1) + after, return_inverse=True)[1], width * 2
    inside = np.zeros(n, bool)
    inside[: n - length + 1] = pages[: n - length + 1] == pages[length - 1 :]
    suffixes = np.flatnonzero(inside)
    suffixes = suffixes[np.argsort(rank[suffixes], kind="stable")]
    if not len(suffixes):
        return np.zeros(n, bool)
    edges = np.flatnonzero(np.diff(rank[suffixes], prepend=-1))
    of = pages[suffixes]
    shared = np.minimum.reduceat(of, edges) != np.maximum.reduceat(of, edges)
    starts = suffixes[np.repeat(shared, np.diff(edges, append=len(suffixes)))]
    marks = np.zeros(n + 1, np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, starts + length, -1)
    return np.cumsum(marks[:-1]) > 0


class Together:
    """Pages that share a suffix array; pages with the same text outside page chrome are held once.

    So copies don't mark each other's text as repeated. ``add`` takes the blocks of a page
    and gives its number.
    """

    def __init__(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.notices: set[int] = set()

    def add(self, host: str, own: list, notices: Iterable[int]) -> int:
        self.notices.update(notices)
        return self.numbers.setdefault((host, tuple(map(tuple, own))), len(self.numbers))

    def read(self) -> None:
        """Number the words of all pages, and name every window of ``REPEATED`` words by a hash."""
        codes: dict[str, int] = {}
        hosts: dict[str, int] = {}
        tokens, lengths, of, sizes, self.articles = [], [], [], [], []
        for host, own in self.numbers:
            before = len(tokens)
            for text, inside in own:
                words = text.split()
                tokens += [codes.setdefault(w, len(codes)) for w in words]
                sizes.append(len(words))
                if inside:
                    self.articles.append((host, text))
            lengths.append(len(tokens) - before)
            of.append(hosts.setdefault(host, len(hosts)))
        self.sizes, self.owner = np.array(sizes, np.int64), np.repeat(np.arange(len(lengths)), lengths)
        words, host = np.array(tokens, np.int64), np.array(of, np.int64)[self.owner]
        # The same word of another host is another token.
        self.tokens = words + host * len(codes)
        count = max(0, len(words) - REPEATED + 1)
        self.whole = self.owner[:count] == self.owner[len(words) - count :]
        mixed = hashes(list(hosts))[host[:count]] if count else np.zeros(0, np.uint64)
        values = hashes(list(codes))[words] if count else mixed
        for i in range(REPEATED if count else 0):
            mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + values[i : i + count]
        self.windows = hashed_further(mixed)

    def texts(self, windows: np.ndarray, notices: np.ndarray) -> list[str]:
        """Main text of every page, where ``windows`` and ``notices`` also stand on pages held elsewhere."""
        marked = repeated_tokens(self.tokens, self.owner)
        for_each = np.zeros(len(marked) + 1, np.int64)
        starts = np.flatnonzero(self.whole & np.isin(self.windows, windows))
        np.add.at(for_each, starts, 1)
        np.add.at(for_each, starts + REPEATED, -1)
        marked |= np.cumsum(for_each[:-1]) > 0
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        counts = np.diff(np.concatenate([[0], np.cumsum(marked)])[ends])
        shares = iter(zip(counts.tolist(), self.sizes.tolist()))
        known = self.notices.union(notices.tolist())
        noticed = iter([h in known for h in named(self.articles).tolist()])
        out = []
        for _, page in self.numbers:
            covers = [next(shares) for _ in page]
            # A page that mostly repeats is another version of a page, and its article stays whole.
            own = sum(c for c, _ in covers) < COVERED * sum(n for _, n in covers)
            out.append("\n".join(
                text for (text, inside), (count, size) in zip(page, covers)
                if ((not next(noticed) or not own or count < size) if inside else count < COVERED * size)
            ))
        return out


def hashes(texts: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(texts, object), categorize=False) if texts else np.zeros(0, np.uint64)


def hashed_further(values: np.ndarray) -> np.ndarray:
    """Hashes of ``BITS`` bits that depend on all bits of ``values``."""
    return ((values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)


def named(texts: Iterable[tuple[str, str]]) -> np.ndarray:
    """A hash of each pair of host and text."""
    return hashed_further(hashes([f"{host}\n{text}" for host, text in texts]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Rising distinct values, many times faster than ``np.unique`` on hashes."""
    rising = np.sort(values)
    return rising[np.concatenate([[True], rising[1:] != rising[:-1]])[: len(rising)]]


def cut(values: np.ndarray, bits: int, shares: int) -> pa.Array:
    """Distinct values of so many bits, packed in ``shares`` ranges."""
    found = distinct(values)
    ends = np.array([(s << bits) // shares for s in range(1, shares)], np.uint64)
    return pa.array([packed(part) for part in np.split(found, np.searchsorted(found, ends))], pa.binary())


def packed(values: np.ndarray) -> bytes:
    """Rising numbers in little space: the bytes of their differences, the high ones first."""
    steps = np.diff(values, prepend=np.uint64(0))
    # Only runs of zeros are worth a search.
    made = zlib.compressobj(strategy=zlib.Z_RLE)
    return made.compress(steps.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()) + made.flush()


def unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64), dtype=np.uint64)


def main_texts(pages: list[str]) -> list[str]:
    """Main text of each page; all are of one host and share a suffix array."""
    held, none = Together(), np.zeros(0, np.uint64)
    places = []
    for page in pages:
        parts = blocks(page)
        places.append(held.add("", [b[:2] for b in parts if not b[2]], named(("", b[0]) for b in parts if b[2]).tolist()))
    held.read()
    texts = held.texts(none, none)
    return [texts[place] for place in places]


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks outside page chrome, and hashes of those inside, of each page."""
    for batch in batches:
        ids, urls, hosts, pages = batch.columns
        keys, own, notices = [], [], []
        for host, page in zip(hosts.to_pylist(), pages.to_pylist()):
            parts = blocks(page.decode("utf-8", "replace"))
            text = json.dumps([host, [b[:2] for b in parts if not b[2]]], ensure_ascii=False).encode()
            keys.append(int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True))
            own.append(zlib.compress(text))
            notices.append(named((host, b[0]) for b in parts if b[2]).tobytes())
        columns = [ids, urls, pa.array(keys, pa.int64()), pa.array(own, pa.binary()), pa.array(notices, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "key", "own", "notices"])


def _together(pages: pa.Table) -> tuple[Together, list[int]]:
    held, places, seen = Together(), [], {}
    for key, own, notices in zip(*(pages[c].to_pylist() for c in ("key", "own", "notices"))):
        if key not in seen:
            seen[key] = json.loads(zlib.decompress(own))
        places.append(held.add(*seen[key], np.frombuffer(notices, np.uint64).tolist()))
    held.read()
    return held, places


def _shared(rows: pa.Table) -> pa.Table:
    """For each group, its windows that another group has too, and its article blocks that are a notice in any."""
    groups = rows["group"].to_pylist()
    windows, notices, articles = ([unpacked(v) for v in rows[c].to_pylist()] for c in ("windows", "notices", "articles"))
    values, counts = np.unique(np.concatenate(windows), return_counts=True)
    twice, noticed = values[counts > 1], distinct(np.concatenate(notices))
    return pa.table({
        "group": pa.array(groups, pa.int64()),
        "windows": pa.array([packed(np.intersect1d(w, twice, assume_unique=True)) for w in windows], pa.binary()),
        "notices": pa.array([packed(np.intersect1d(a, noticed, assume_unique=True)) for a in articles], pa.binary()),
    })


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    A null or empty html gives an empty text; pages without a url form a host of
    their own. Pages are dealt to groups of about ``TOGETHER`` bytes by their text, so that
    copies meet; a group has one suffix array. Groups then exchange hashes of their
    windows, so text counts as repeated wherever in the host it stands, and the result
    doesn't depend on the groups. Short hashes go first, and whole ones only of windows
    whose short hash another group has too.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), body("html").alias("html"))
    size = pages.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    groups = max(math.ceil(size / TOGETHER), pages.sparkSession.sparkContext.defaultParallelism)
    shares = math.ceil(groups / 8)
    parsed = rows.mapInArrow(_parsed, "page_id long, url string, key long, own binary, notices binary")
    dealt = parsed.withColumn("group", F.pmod("key", F.lit(groups))).repartition("group")

    # So many bits that few windows share a short hash by chance; there are fewer windows than bytes.
    short = min(BITS, size.bit_length() + 3)
    none = np.zeros(0, np.uint64)

    def offer(table: pa.Table, bits: int, **values: np.ndarray) -> pa.Table:
        """The hashes of a group, cut into shares that meet those of other groups."""
        columns = {name: cut(values.get(name, none), bits, shares) for name in ("windows", "notices", "articles")}
        return pa.table({"share": pa.array(range(shares), pa.int32()), "group": pa.array([table["group"][0].as_py()] * shares, pa.int64())} | columns)

    def sketched(table: pa.Table) -> pa.Table:
        held, _ = _together(table)
        return offer(table, short, windows=held.windows[held.whole] >> np.uint64(BITS - short))

    def received(shared: pa.Table, column: str) -> np.ndarray:
        return np.concatenate([none, *map(unpacked, shared[column].to_pylist())])

    def offered(table: pa.Table, shared: pa.Table) -> pa.Table:
        held, _ = _together(table)
        windows = held.windows[held.whole]
        likely = windows[np.isin(windows >> np.uint64(BITS - short), received(shared, "windows"))]
        return offer(table, BITS, windows=likely, notices=np.array(list(held.notices), np.uint64), articles=named(held.articles))

    def finished(table: pa.Table, shared: pa.Table) -> pa.Table:
        held, places = _together(table)
        texts = held.texts(received(shared, "windows"), received(shared, "notices"))
        out = [texts[place] for place in places]
        return pa.table({
            "page_id": table["page_id"], "url": table["url"], "text": pa.array(out, pa.string()), "n_chars": pa.array(map(len, out), pa.int64()),
        })

    offers = "share int, group long, windows binary, notices binary, articles binary"
    answers = "group long, windows binary, notices binary"
    groups_of_pages = dealt.groupBy("group")
    likely = groups_of_pages.applyInArrow(sketched, offers).groupBy("share").applyInArrow(_shared, answers)
    sent = groups_of_pages.cogroup(likely.groupBy("group")).applyInArrow(offered, offers)
    shared = sent.groupBy("share").applyInArrow(_shared, answers)
    return groups_of_pages.cogroup(shared.groupBy("group")).applyInArrow(finished, "page_id long, url string, text string, n_chars long")
