"""Main text of web pages by the consensus of their host.

Every page scores its containers by the plain text they hold.  A container is
known by its generalised path (tags and classes, digits dropped), and the
pages of a host vote on the paths.  Each page is then read again at the
winning path, so a page whose own layout misleads is put right by its peers.
"""

from __future__ import annotations

import re
from hashlib import md5
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakwise.llm.worktables import WorkTables

CONTAINERS = frozenset("html body main article section div td center form".split())
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr th figure figcaption address hr".split()
)
#: Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title nav header footer aside button select label legend menu noscript template iframe svg object dialog".split()
)
#: Words in a class, id or role that mark the same, unless the element holds the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo banner sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs header footer masthead cookie cookies consent notice alert popup modal newsletter subscribe "
    "signup share sharing social related recommended comment comments disqus respond replies widget pagination".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A longer path is known by its hash and last steps, so that memory grows with
#: the number of nested elements, not with its square.
PATH_LENGTH = 300
#: A container's text counts this much less for each container around it.
OUTWARD = 0.8

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    r"|<(script|style|textarea)\b[^>]*+>(?:.*?</\1\s*>|.*)"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|[^<]++|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


class Page:
    """Text blocks of a page and the containers they are in.

    ``containers`` has the generalised path and the parent of each container;
    ``blocks`` has the innermost container, the text and the linked
    characters of each block outside skipped elements.  Forms and elements marked
    by their names are containers, too; their text counts only if they hold the
    article.  An article's own header belongs to it.
    """

    def __init__(self, html: str | None) -> None:
        self.containers: list[tuple[str, int]] = [("", -1)]
        self.blocks: list[tuple[int, str, int]] = []
        self._marked: set[int] = set()
        self._pieces: list[str] = []
        self._linked = 0
        # Open elements: tag, container, and whether they are skipped, in a link
        # and in an article.
        stack: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]
        for token in _TOKEN.finditer(html or ""):
            tag = token[3]
            if tag is None:
                text = token[0]
                if token[1] is None and not text.startswith(("<!", "<?")) and not stack[-1][2]:
                    self._pieces.append(text)
                    if stack[-1][3]:
                        self._linked += len(text.strip())
                continue
            tag = tag.lower()
            if tag == "br":
                self._pieces.append(" ")
            if tag in BLOCKS or tag in SKIPPED:
                self._close_block(stack[-1][1])
            if token[2]:
                self._end(stack, tag)
            elif tag not in VOID and (tag in BLOCKS or tag in SKIPPED or tag == "a" or _marked(tag, token[4])):
                self._start(stack, tag, token[4])
        self._close_block(stack[-1][1])
        self._marked -= self._holders()

    def _holders(self) -> set[int]:
        """Marked containers that hold most of the plain text, a main element
        or all articles of the page: their names speak of something else.

        If just one article or main element is outside marked containers, it
        is the text, however long the others are.
        """
        if not self._marked:
            return set()
        plain, mains, articles = ([0] * len(self.containers) for _ in range(3))
        for container, text, linked in self.blocks:
            plain[container] += max(0, len(text) - 2 * linked)
        for i in range(len(self.containers) - 1, 0, -1):
            path, parent = self.containers[i]
            mains[i] += _tag(path) == "main"
            articles[i] += _tag(path) == "article"
            for held in (plain, mains, articles):
                held[parent] += held[i]
        shown = self._inside({0})
        if sum(shown[i] and _tag(path) in ("article", "main") for i, (path, _) in enumerate(self.containers)) == 1:
            plain = [0] * len(plain)
        return {i for i in self._marked if 2 * plain[i] > plain[0] or mains[i] or 0 < articles[i] == articles[0]}

    def _start(self, stack: list, tag: str, attributes: str) -> None:
        if tag in ("p", "li", "a", "td", "tr", "dt", "dd") and stack[-1][0] == tag:
            stack.pop()
        _, container, skipped, linked, article = stack[-1]
        marked = _marked(tag, attributes)
        own_header = tag == "header" and article and not marked
        skipped = skipped or (tag in SKIPPED and not own_header) or (marked and tag not in BLOCKS)
        if (tag in CONTAINERS or marked) and not skipped:
            found = _CLASS.search(attributes)
            names = sorted(set(_WORD.findall(found[1].lower()))) if found else []
            around = self.containers[container][0]
            if len(around) > PATH_LENGTH:
                around = f"#{md5(around.encode()).hexdigest()}"
            self.containers.append((f"{around}>{'.'.join([tag, *names])}", container))
            container = len(self.containers) - 1
            if marked:
                self._marked.add(container)
        stack.append((tag, container, skipped, linked or tag == "a", article or tag == "article"))

    @staticmethod
    def _end(stack: list, tag: str) -> None:
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                del stack[i:]
                return
            # Only a container's own end tag closes a container.
            if stack[i][0] in CONTAINERS and tag not in CONTAINERS | SKIPPED:
                return

    def _close_block(self, container: int) -> None:
        text = " ".join(unescape("".join(self._pieces)).split())
        if text:
            self.blocks.append((container, text, self._linked))
        self._pieces, self._linked = [], 0

    def scores(self) -> dict[str, float]:
        """Share of the page's plain text that each path's best container holds."""
        held = [0.0] * len(self.containers)
        shown = self._inside({0})
        blocks = [block for block in self.blocks if shown[block[0]]]
        for container, text, linked in blocks:
            held[container] += max(0, len(text) - 2 * linked)
        for i in range(len(held) - 1, 0, -1):  # from the innermost containers outwards
            held[self.containers[i][1]] += OUTWARD * held[i]
        total = sum(max(0, len(text) - 2 * linked) for _, text, linked in blocks)
        best: dict[str, float] = {}
        for (path, _), score in zip(self.containers, held):
            if score and path:
                best[path] = max(best.get(path, 0.0), score / total)
        return best

    def _inside(self, chosen: set[int]) -> list[bool]:
        """Is each container one of the chosen ones or in one, but not in a
        marked one there?"""
        inside: list[bool] = []
        for i, (_, parent) in enumerate(self.containers):
            inside.append(i in chosen or (parent >= 0 and inside[parent] and i not in self._marked))
        return inside

    def _around(self, chosen: list[int], inside: list[bool]) -> set[int]:
        """Containers around the chosen ones that belong to the same text.

        That is the outermost article, or else every container that adds
        mostly unlinked text: blocks of its own, or any before the chosen
        container.  What follows in other containers may be comments.
        """
        count = len(self.containers)
        # The blocks in a container follow each other from ``first`` to ``stop``.
        first, stop, article = [len(self.blocks)] * count, [0] * count, [0] * count
        for k, (container, _, _) in enumerate(self.blocks):
            first[container], stop[container] = min(first[container], k), k + 1
        for i in range(count - 1, 0, -1):
            parent = self.containers[i][1]
            first[parent], stop[parent] = min(first[parent], first[i]), max(stop[parent], stop[i])
        for i, (path, parent) in enumerate(self.containers[1:], 1):
            article[i] = article[parent] or (i if _tag(path) == "article" else 0)
        shown = self._inside({0, *chosen})
        found: set[int] = set()
        seen = set(self._marked)
        for inner in chosen:
            if article[inner]:
                found.add(article[inner])
                continue
            outer = self.containers[inner][1]
            while stop[inner] and outer > 0 and outer not in seen and _tag(self.containers[inner][0]) != "main":
                seen.add(outer)
                added = [*range(first[outer], first[inner]), *range(stop[inner], stop[outer])]
                added = [k for k in added if shown[self.blocks[k][0]] and not inside[self.blocks[k][0]]]
                if any(k >= stop[inner] and self.blocks[k][0] != outer for k in added):
                    break
                if added and 2 * sum(self.blocks[k][2] for k in added) >= sum(len(self.blocks[k][1]) for k in added):
                    break
                found.add(outer)
                inner, outer = outer, self.containers[outer][1]
        return found

    def text(self, path: str | None) -> str:
        """Blocks at and below ``path`` and of the article around it; at the
        page's own best path if it has no such container, and all blocks if it
        has no container at all."""
        if not path or all(p != path for p, _ in self.containers):
            scores = self.scores()
            path = max(scores, key=lambda p: (scores[p], p)) if scores else ""
        chosen = [i for i, (own, _) in enumerate(self.containers) if own == path]
        inside = self._inside(set(chosen))
        inside = self._inside({*chosen, *self._around(chosen, inside)})
        return "\n".join(text for container, text, _ in self.blocks if inside[container])


def _tag(path: str) -> str:
    """Tag of the container that a path leads to."""
    return path.rpartition(">")[2].partition(".")[0]


def _marked(tag: str, attributes: str) -> bool:
    """Does the tag, a class, id or role say that the element isn't article text?"""
    if tag == "form":
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return any(not SKIPPED_NAMES.isdisjoint(_WORD.findall(m[1].lower())) for m in _NAMES.finditer(attributes))


def extract_text(
    pages: DataFrame, *, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Main text of every page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and
    ``path`` (the host's winning path).  Blocks are parted by one line end
    and white space inside them is one blank.  Null pages and pages without
    text give an empty text; urls without a host vote together.
    """
    work = WorkTables(pages.sparkSession, "html-extraction")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"), host.alias("host"))

    def vote(pages: pa.Array) -> pa.Array:
        return pa.array([list(Page(h).scores().items()) for h in pages.to_pylist()], pa.map_(pa.string(), pa.float64()))

    def read(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([Page(h).text(p) for h, p in zip(pages.to_pylist(), paths.to_pylist())], pa.string())

    votes = pages.select("host", F.explode(F.arrow_udf(vote, "map<string,double>")("html")).alias("path", "share"))
    winners = (
        votes.groupBy("host", "path")
        .agg(F.sum(F.col("share").cast("decimal(30,12)")).alias("votes"))
        .groupBy("host")
        .agg(F.max(F.struct("votes", "path")).alias("best"))
        .select("host", F.col("best.path").alias("path"))
    )
    # Written first, so that the planner knows its size and can broadcast it.
    chosen = pages.join(work.write(winners, "winners"), "host", "left")
    return chosen.select("page_id", "url", F.arrow_udf(read, "string")("html", "path").alias("text"), "path")
