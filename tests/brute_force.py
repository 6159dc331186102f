"""Python reference implementations for logic SQL cannot express, such as decompression and link graph analysis."""

import bz2
import gzip
import re
import zlib
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq

BOM = "\ufeff"


def table(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return [word for word in re.split("[ \t\n\r\f]", text or "") if word]


def split_page_words(content: str | None) -> list[str]:
    return words((content or "").removeprefix(BOM))


def split_raw_lines(content: str | None) -> list[bytes]:
    return (content or "").removeprefix(BOM).encode().splitlines(keepends=True)


def page_lines(content: str | None) -> list[str]:
    return [line.rstrip(b"\r\n").decode() for line in split_raw_lines(content)]


def is_hidden(path: str) -> bool:
    return any(name.startswith(("_", ".")) for name in path.split("/"))


def decompress(path: str, content: bytes) -> bytes:
    for extension, decompressor in {
        ".gz": gzip.decompress,
        ".bz2": bz2.decompress,
        ".deflate": zlib.decompress,
    }.items():
        if path.endswith(extension):
            return decompressor(content or b"no archive")
    return content


def read_visible_files(tables_dir: str) -> dict[str, bytes]:
    """Return the decompressed bytes of each non-hidden file, without a leading byte-order mark."""
    rows = (
        row for row in table(tables_dir, "crawl_files") if not is_hidden(row["path"])
    )
    return {
        row["path"]: decompress(row["path"], row["content"]).removeprefix(BOM.encode())
        for row in rows
    }


def parse_records(
    data: bytes, delimiter: str | None = None, max_line_bytes: float = np.inf
) -> list[str]:
    if delimiter:
        *terminated_records, remainder = data.split(delimiter.encode())
        sized_records = [
            (record, len(record + delimiter.encode())) for record in terminated_records
        ] + [(remainder, len(remainder))]
    else:
        sized_records = [
            (line.rstrip(b"\r\n"), len(line)) for line in data.splitlines(keepends=True)
        ]
    return [
        record.decode(errors="replace")
        for record, size in sized_records
        if 0 < size < max_line_bytes
    ]


def count_file_hits(files: dict[str, bytes], keyword: str, **options) -> dict[str, int]:
    hits = {
        path: sum(keyword in record for record in parse_records(files[path], **options))
        for path in sorted(files)
    }
    return {path: count for path, count in hits.items() if count}


def search(
    files: dict[str, bytes], keyword: str, **options
) -> list[tuple[str, str, int]]:
    """Return ``(link, path, score)`` by descending score, keeping the greatest matching path for each link."""
    results_by_link = {
        parse_records(files[path])[0]: (path, hits + 5 * (path in keyword))
        for path, hits in count_file_hits(files, keyword, **options).items()
    }
    return sorted(
        ((link, *result) for link, result in results_by_link.items()),
        key=lambda row: (-row[2], row[0]),
    )


def count_words(texts: Iterable[bytes]) -> Counter:
    return Counter(
        word for data in texts for word in words(data.decode(errors="replace"))
    )


def build_adjacency_matrix(
    tables_dir: str, keyword: str = ""
) -> tuple[list[str], np.ndarray]:
    """Return the links with a page containing the keyword, and their adjacency matrix indexed ``[source, target]``."""
    contents = [row["content"] for row in table(tables_dir, "crawl_pages")]
    pages = [
        (lines[0], content)
        for content in contents
        if (lines := page_lines(content)) and lines[0]
    ]
    links = sorted({link for link, content in pages if keyword in content})
    link_index = {link: index for index, link in enumerate(links)}
    matrix = np.zeros((len(links), len(links)))
    for link, content in pages:
        for target in re.findall('href="([^"]*)"', content):
            if link != target and link in link_index and target in link_index:
                matrix[link_index[link], link_index[target]] = 1
    return links, matrix


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_char != target_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
