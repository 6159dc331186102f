"""Small test tables covering edge cases. All text, links and corrupt files are synthetic."""

import bz2
import gzip
import random
import zlib
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from pagesift.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 8, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_WORDS = [
    *["cat", "dog", "the", "of"] * 6,
    *[
        "Cat,",
        "cats",
        "cat9",
        "cat_id",
        "scatter",
        "CAT",
        "cat\u0301",
        "𠮷cat",
        "😀cat",
        "catdog",
        "fish",
        "c.t",
        "c++",
    ],
    *[
        "café",
        "cafe\u0301",
        "😀",
        "～",
        "婮洓",
        "бума",
        "\ufeff",
        "\ufeffcat",
        "a\x0bb",
        "a\xa0b",
        "a\u2028b",
        "a\x85",
    ],
    *[
        '"quoted"',
        "it's",
        "up\\down",
        "${name}",
        "100%",
        "a_b",
        ":::///",
        "2024-03-012024-03-01",
        "12345-67-890",
    ],
    *[
        "a",
        "ab",
        "abc",
        "abcd",
        "abcde",
        "concatenate",
        "concatenation",
        "x" * 210,
        "crawl/a/1.txt",
        "\x00",
    ],
]
_WORD_SEPARATORS = [" "] * 8 + ["  ", "\t", "\f"]
_LINKS = [
    "http://portal.example/",
    *(f"http://site{n}.example/" for n in range(14)),
    "",
    " padded ",
    "https://cat/😀",
]
_FOLDERS = [
    "crawl/a",
    "crawl/a/deep/er",
    "crawl/ab",
    "crawl/b c+%20",
    "crawl/é😀",
    "crawl/～",
    "other",
]
_KEYWORDS = [
    *[
        "cat",
        "cat",
        "Cat",
        "dog",
        "the",
        "",
        None,
        " ",
        " cat ",
        "cat cat",
        "the cat dog",
        "of\tthe",
        "cat\ndog",
        "a",
    ],
    *[
        "c.t",
        "c++",
        "up\\down",
        "${name}",
        "it's",
        "😀",
        "😀cat",
        "\ufeff",
        "\ufeffcat",
        "é",
        "婮洓",
        "\x00",
        "zzqx",
    ],
    *["crawl/a/1.txt", "cat crawl/a/1.txt", "catenat", "\r", "http"],
]
_TYPOS = [
    *[
        "ct",
        "z",
        "zz",
        "zzz",
        "caats",
        "abdce",
        "abcdefg",
        "oncatenaet",
        "concatanition",
    ],
    *["😀😀", "бум", "x" * 208, "𠮷ct"],
]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            folder / f"{name}.parquet",
            row_group_size=50,
        )
    return str(folder)


class EdgeCaseCrawlGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice
        numbered_paths = [
            f"{self._pick(_FOLDERS)}/{index}.txt" for index in range(2, 70)
        ]
        keyword_substrings = ["crawl/a/1.txt", "cat", "at", "og", "he", ""]
        self._paths = [
            *keyword_substrings,
            "crawl/a",
            "crawl//x",
            "crawl/a/",
            "/top",
            *numbered_paths,
        ]

    def tables(self) -> dict[str, list[tuple]]:
        return {
            "crawl_files": self._files(),
            "crawl_pages": [
                (path, self._host(), self._maybe(self._time()), self._content())
                for path in self._paths
            ],
            "crawl_lines": self._repeated(self._feed()),
            "crawl_changes": self._repeated(self._changes()),
            "watch_keywords": list(enumerate(_KEYWORDS, start=-2)),
            "search_requests": self._repeated(self._requests()),
            "saved_hits": self._saved_hits(),
            "saved_counts": self._repeated(self._saved_counts()),
            "relevance_labels": self._labels(),
            "pages": [
                (page_id, self._maybe(self._pick(_LINKS)), self._content())
                for page_id in range(-2, 30)
            ],
            "documents": [(doc_id, self._content()) for doc_id in range(20)],
        }

    def _files(self) -> list[tuple]:
        compressors = {
            ".txt": bytes,
            ".html": bytes,
            ".gz": gzip.compress,
            ".bz2": bz2.compress,
            ".deflate": zlib.compress,
        }
        near_limit_lines = [
            b"cat".ljust(size) + newline
            for size in (98, 97, 99)
            for newline in (b"\n", b"\r\n")
        ]
        files = {
            "at": b"http://bonus.example/\ncat\n",
            "two.gz": gzip.compress(b"http://two.example/\nca") + gzip.compress(b"t\n"),
            "two.bz2": bz2.compress(b"http://two.example/\xc3")
            + bz2.compress(b"\xa9\ncat"),
            "host:80/[a]*{b}?.txt": b"http://odd.example/\ncat \xff\xc3 \xed\xa0\x80\xf0\x9f\x98</p></p>cat</p>",
            "limit.txt": b"\xef\xbb\xbf" + b"".join(near_limit_lines),
            "k=1/visible.txt": b"cat".ljust(99),
            "_k=1/hidden.gz": b"cat, but no archive",
            "_metadata": b"cat",
            ".trash/cut.bz2": bz2.compress(b"cat\n" * 50)[:-3],
            "crawl/_cut.deflate": zlib.compress(b"cat\n" * 50)[:-3],
            "crawl/_trailing.gz": gzip.compress(b"cat") + b"x",
            "crawl/.nothing.gz": b"",
        }
        for index in range(40):
            extension, compress = self._pick(list(compressors.items()))
            files[f"{self._pick(_FOLDERS)}/{index}{extension}"] = compress(
                (self._content() or "").encode()
            )
        return [(path, self._time(), content) for path, content in files.items()]

    def _feed(self) -> list[tuple]:
        rows = []
        for index, path in enumerate(self._paths[:40]):
            for line_no in range(
                1, 200 if index == 12 else self._random.randint(2, 14)
            ):
                line = self._pick(_LINKS) if line_no == 1 else self._line()
                read_at = self._time()
                if self._random.random() < 0.9:
                    rows.append(
                        (
                            path,
                            line_no,
                            self._maybe(line),
                            read_at,
                            read_at + self._delay(),
                        )
                    )
        return rows

    def _changes(self) -> list[tuple]:
        paths = [
            *self._paths[:30],
            *[self._paths[11]] * 15,
            "crawl/a/new.txt",
            "crawl/new.txt",
        ]
        rows = []
        for change_id in self._random.sample(range(-20, 200), 90):
            deleted = self._random.random() < 0.25
            changed_at = self._time()
            page = self._pick(paths), self._host(), deleted, self._content()
            rows.append((change_id, *page, changed_at, changed_at + self._delay()))
        return rows

    def _requests(self) -> list[tuple]:
        input_dirs = [
            *_FOLDERS,
            *["crawl"] * 6,
            "crawl/a//",
            "crawl/a/1.txt",
            "cat",
            "nowhere",
            "/",
            "",
            None,
        ]
        output_dirs = [
            *["results/1"] * 4,
            "crawl/a/out",
            "crawl/",
            "crawl/abc",
            "",
            None,
        ]
        keywords = [*["cat"] * 30, *["cat crawl/a/1.txt"] * 10, *_TYPOS, *_KEYWORDS * 3]
        rows = []
        for request_id, keyword in enumerate(keywords):
            input_dir = self._pick(input_dirs)
            requested_at = self._time()
            rows.append(
                (
                    request_id,
                    input_dir,
                    self._pick(output_dirs),
                    keyword,
                    requested_at,
                    requested_at + self._delay(),
                )
            )
        return rows

    def _saved_hits(self) -> list[tuple]:
        counts = ["1", "1", "2", "3", "+4", "-5", "007", "9" * 18]
        invalid_lines = [
            None,
            "",
            "torn",
            "a:::///",
            "a:::/// 1",
            "a:::///1\n",
            "a:::///1.5",
            "a:::///" + "9" * 19,
        ]
        invalid_lines += ["a:::///٣", "gone:::///1", "a:::///1b:::///2", "a::::////1"]
        rows = []
        for request_id in [*range(45), 9999]:
            for line_no in range(1, self._random.randint(2, 8)):
                valid_line = f"{self._pick(self._paths[:14])}:::///{self._pick(counts)}"
                rows.append(
                    (
                        request_id,
                        line_no,
                        (
                            valid_line
                            if self._random.random() < 0.9
                            else self._pick(invalid_lines)
                        ),
                    )
                )
        return rows

    def _saved_counts(self) -> list[tuple]:
        counts = [
            "1",
            "0",
            "0012",
            "9" * 12,
            "9" * 13,
            "-3",
            "+3",
            "1.5",
            "",
            "1\n",
            "1\t2",
        ]
        lines = (
            f"{self._pick([*_WORDS, '', 'a b'])}\t{self._pick(counts)}"
            for _ in range(200)
        )
        return [
            (f"counts/{index % 4}", index // 4 + 1, self._maybe(line))
            for index, line in enumerate(lines)
        ]

    def _labels(self) -> list[tuple]:
        paths = [*self._paths[:25], "gone"]
        grades = [0, 0, 1, 2, 3, None]
        keyword_ids = [*[-2, 1, 3, 4] * 8, *range(5, 20), 9999]
        return [
            (label_id, self._pick(keyword_ids), self._pick(paths), self._pick(grades))
            for label_id in range(-10, 200)
        ]

    def _content(self) -> str | None:
        if self._random.random() < 0.15:
            return self._pick(
                [None, "", "\ufeff", "\n", "\r\n\r", "\ufeff\ufeff", " \t", "cat"]
            )
        lines = [self._pick(_LINKS)]
        for _ in range(self._random.randint(0, 7)):
            lines.append(
                self._line()
                + self._pick(["", "", "</p>", f' <a href="{self._pick(_LINKS)}">'])
            )
        text = "".join(line + self._pick(["\n", "\n", "\r\n", "\r"]) for line in lines)
        return self._pick(["", "", "\ufeff"]) + self._pick([text, text.rstrip("\r\n")])

    def _line(self) -> str:
        return "".join(
            self._pick(_WORDS) + self._pick(_WORD_SEPARATORS)
            for _ in range(self._random.randint(0, 5))
        )[:-1]

    def _host(self) -> str | None:
        return self._pick(
            ["a.example", "a.example", "A.example", "b.example", "", None]
        )

    def _time(self) -> datetime:
        return START_TIME + timedelta(
            hours=self._pick([*range(0, 60, 2), 170, 400]),
            microseconds=self._pick([0, 0, 0, -1]),
        )

    def _delay(self) -> timedelta:
        return timedelta(
            hours=self._pick([0, 0, 1, 30, 500]), microseconds=self._pick([0, 1])
        )

    def _maybe[T](self, value: T) -> T | None:
        return None if self._random.random() < 0.07 else value

    def _repeated(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows, len(rows))
