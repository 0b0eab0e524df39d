"""Extract the main text of each page by diffing it against the page with the nearest URL.

Neighbouring pages on a host share a template, so lines they have in common, in order, are
boilerplate. Diffing misses adverts that vary between pages and misclassifies lines that two
articles happen to share, so explicit signals from the markup are applied as well.
"""

import json
import re
import zlib
from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.core.frames import flatten_struct, unique_column_name
from milepost.core.joins import join_lookup
from milepost.core.scratch import materialize_as_parquet
from milepost.llm.batches import scalar_udf
from milepost.llm.columns import text_or_empty
from milepost.llm.web.markup import Line, parse_page
from milepost.llm.web.partners import find_partners

_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |readers?'? )?(comments|responses|replies)( \(\d+\)|:)?|leave a (comment|reply)"
)
_URL = r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?([^/?#]*)([^?#]*)"
_RESULT_SCHEMA = (
    "text string, n_chars long, partner_url string, n_lines int, n_shared_lines int"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``. Requires ``page_id`` and ``url``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space. Also adds ``n_chars``, ``partner_url`` (the page it was compared with), ``n_lines`` and
    ``n_shared_lines`` (the number of lines shared with that page).

    The partner is the nearest non-duplicate page in the host's URL order, skipping any number of
    duplicates. Of the preceding and following candidates, the one with the longer common path is
    used. Without a partner (e.g. a null URL, or a host with only duplicates of one page), only the
    markup is used. Null and empty pages yield an empty string. Pages are parsed once and
    materialized, and their line hashes are evenly range-partitioned by URL regardless of host size.
    """
    url = text_or_empty("url")
    host = F.lower(F.regexp_extract(url, _URL, 1))
    path = F.regexp_extract(url, _URL, 2)
    parse_udf = scalar_udf(
        _parse, "heading long, hashes array<long>, sizes array<int>, lines binary"
    )
    parsed = pages.select(
        F.struct("*").dropFields("html").alias("row"),
        F.struct(host.alias("host"), path.alias("path"), url.alias("url")).alias(
            "address"
        ),
        F.concat_ws(" ", host, path, url, "page_id").alias("key"),
        parse_udf(text_or_empty("html")).alias("page"),
    )
    outline = F.struct("address.*", "page.heading", "page.hashes", "page.sizes").alias(
        "outline"
    )
    parsed = parsed.select("row", "key", "page.lines", outline)
    parsed = materialize_as_parquet(
        parsed.withColumn("id", F.monotonically_increasing_id())
    )
    partners = find_partners(parsed.select("id", "key", "outline")).withColumn(
        "pages", F.lit(1)
    )
    paired = join_lookup(parsed, partners, "id", weight="pages", spread_by="id")

    result_col = unique_column_name(pages, "_extracted")
    extracted = scalar_udf(_difference, _RESULT_SCHEMA)(
        "lines", "partner_url", "shared"
    )
    return flatten_struct(
        paired.select("row.*", extracted.alias(result_col)), result_col
    )


def _parse(html: str) -> tuple[int | None, list[int], list[int], bytes]:
    """Parse a page into its heading hash, line hashes, line text lengths and compressed lines.

    The compressed lines take far less space than the equivalent Spark rows.
    """
    title, lines = parse_page(html)
    heading = title + "".join(line.text for line in lines if line.is_headline)
    packed = zlib.compress(json.dumps(lines, ensure_ascii=False).encode(), level=3)
    hashes = [_hash(line.text) for line in lines]
    sizes = [0 if line.is_chrome or line.is_link else len(line.text) for line in lines]
    return _hash(heading) if heading else None, hashes, sizes, packed


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


def _difference(
    packed: bytes, partner: str | None, positions: list[int] | None
) -> tuple:
    lines = [Line(*fields) for fields in json.loads(zlib.decompress(packed))]
    shared = set(positions or ())
    text = " ".join(lines[i].text for i in _select_article_lines(lines, shared))
    return text, len(text), partner, len(lines), len(shared)


def _select_article_lines(lines: Sequence[Line], shared: set[int]) -> list[int]:
    """Return the indices of lines to keep: those unique to the page within the article container.

    A shared line or bare link is kept if it lies between two unique lines in the same slot. In
    content marked up as an article, it is also kept if it is prose or its slot has unique lines.
    """
    candidates, is_article = _candidate_lines_from_markup(lines)
    unique_indices = [i for i in candidates if i not in shared and not lines[i].is_link]
    if unique_indices and not is_article:
        container = _find_article_container(lines, unique_indices)
        candidates = [i for i in candidates if i in container]

    last_unique = {lines[i].slot: i for i in unique_indices}
    first_unique = {lines[i].slot: i for i in reversed(unique_indices)}

    def should_keep(i: int, line: Line) -> bool:
        if line.slot not in last_unique:
            return line.is_prose and (is_article or i not in shared)
        return (
            is_article
            or line.is_prose
            or first_unique[line.slot] <= i <= last_unique[line.slot]
        )

    return [i for i in candidates if should_keep(i, lines[i])]


def _candidate_lines_from_markup(lines: Sequence[Line]) -> tuple[list[int], bool]:
    """Return candidate line indices based on markup, and whether they are marked as an article."""
    candidates = [i for i, line in enumerate(lines) if not line.is_chrome]
    headlines = [lines[i] for i in candidates if lines[i].is_headline]
    total_chars = sum(len(lines[i].text) for i in candidates)

    def contains_article(indices: list[int]) -> bool:
        has_headline = any(lines[i].is_headline for i in indices)
        is_large = 4 * sum(len(lines[i].text) for i in indices) >= total_chars
        return bool(indices) and (has_headline or is_large or not headlines)

    headline_article_ids = {line.article for line in headlines} - {0}
    article_ids = headline_article_ids or {lines[i].article for i in candidates} - {0}
    article_indices = [i for i in candidates if lines[i].article in article_ids]
    if contains_article(article_indices):
        return article_indices, True
    main_indices = [i for i in candidates if lines[i].in_main]
    return (main_indices if contains_article(main_indices) else candidates), False


def _find_article_container(lines: Sequence[Line], unique_indices: list[int]) -> range:
    """Return the line range of the smallest element enclosing headline and body, up to comments."""
    headline = [i for i in unique_indices if lines[i].is_headline][:1]
    body = _find_article_body(lines, unique_indices, *headline)
    start, stop = min(headline + body), body[-1] + 1
    depth = min(
        [lines[body[0]].depth - 1, *(line.joint for line in lines[start + 1 : stop])]
    )
    while start > 0 and lines[start].joint >= depth:
        start -= 1
    while stop < len(lines) and lines[stop].joint >= depth:
        stop += 1
    comment_starts = (
        i for i in range(body[0], stop) if _COMMENTS_HEADING.fullmatch(lines[i].text)
    )
    return range(start, next(comment_starts, stop))


def _find_article_body(
    lines: Sequence[Line], unique_indices: list[int], headline: int | None = None
) -> list[int]:
    """Find the sibling blocks with the most unique text, plus same-slot blocks in other sections.

    After a headline, the first sibling group with at least a quarter of the largest group's text
    is used, since a reader's comment can be longer than the article itself.
    """
    parents, siblings = _parent_elements(lines), {}
    for i in [
        i for i in unique_indices if headline is None or i > headline
    ] or unique_indices:
        siblings.setdefault((parents[i], lines[i].slot), []).append(i)
    sizes = {
        key: sum(len(lines[i].text) for i in indices)
        for key, indices in siblings.items()
    }
    min_size = max(sizes.values()) / (1 if headline is None else 4)
    parent, slot = next(key for key, size in sizes.items() if size >= min_size)
    if headline is not None and parents[headline] == parent:
        return siblings[parent, slot]
    return [i for i in unique_indices if lines[i].slot == slot]


def _parent_elements(lines: Sequence[Line]) -> list[tuple[int, int]]:
    """Return the parent element of each line's block as a (first line index, depth) pair."""
    path, parents = [], []
    for i, line in enumerate(lines):
        path[line.joint :] = [(i, depth) for depth in range(line.joint, line.depth)]
        parents.append(path[-2:][0])
    return parents
