"""Test reading a crawl directory. The corrupt archives and invalid bytes are synthetic test data."""

import bz2
import gzip
import random
import zlib
from itertools import batched

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import concat, lit

from pagesift.jobs.search import search_files
from pagesift.operators.search import count_hits_by_path
from pagesift.session import BLOCK_BYTES, NAMES_PER_SCAN, SMALL_FILE_BYTES, overridden
from pagesift.sources.blocks import split_into_blocks
from pagesift.sources.packed_files import pack_files, unpack_files
from pagesift.sources.text_files import (
    CrawlFiles,
    read_lines,
    read_numbered_lines,
    read_pages,
    with_file_links,
)
from tests.brute_force import parse_records
from tests.comparison import assert_rows

BOM = b"\xef\xbb\xbf"


def collect_sorted_lines(df) -> list[str]:
    return [row.line for row in sorted(df.collect())]


def generate_random_text(
    n_lines: int, max_length: int, ends=(b"\n", b"\r\n", b"\r")
) -> bytes:
    rng = random.Random(n_lines)
    lines = (
        rng.randbytes(max_length).hex()[: rng.randint(0, max_length)]
        for _ in range(n_lines)
    )
    return b"first\n" + b"".join(line.encode() + rng.choice(ends) for line in lines)


@pytest.mark.parametrize(
    ("content", "options", "expected"),
    [
        (b"a\nb\r\nc\rd\n\ne", {}, ["a", "b", "c", "d", "", "e"]),
        (b"a\n", {}, ["a"]),
        (b"a\n\n", {}, ["a", ""]),
        (b"\n", {}, [""]),
        (b"", {}, []),
        (BOM, {}, []),
        (BOM + b"a\n" + BOM + b"b\n", {}, ["a", "\ufeffb"]),
        ("a\fb\x85c\u2028d".encode(), {}, ["a\fb\x85c\u2028d"]),
        (b"a\xff\xe2\x82\nb", {}, ["a\ufffd\ufffd", "b"]),
        (b"a\nb##c####d##", {"delimiter": "##"}, ["a\nb", "c", "", "d"]),
        (
            b"abc\nabcd\nab\r\nabc\r\n\xc3\xa9\xc3\xa9\nwxyz",
            {"max_line_bytes": 5},
            ["abc", "ab", "wxyz"],
        ),
        (BOM + b"abc\n\xff\xff\n", {"max_line_bytes": 5}, ["abc", "\ufffd\ufffd"]),
        (BOM + "aé¶b¶".encode(), {"delimiter": "¶"}, ["aé", "b"]),
        (b"ab##abc##abcd", {"delimiter": "##", "max_line_bytes": 5}, ["ab", "abcd"]),
    ],
)
def test_splits_file_into_records(
    spark, make_tree, each_plan, content, options, expected
):
    assert (
        collect_sorted_lines(read_lines(spark, make_tree({"page": content}), **options))
        == expected
    )


def test_paths_are_relative_and_verbatim(spark, make_tree, each_plan, each_storage):
    names = [
        "a b/c%20d+é😀.txt",
        "k=1/x",
        "host:80/[x]*{y}?#\\.txt",
        "deep/er/and/deeper/a_b.c",
    ]
    hidden_names = [
        "_a",
        ".a",
        "_d/a",
        "d/.e/a",
        "_k=1/a",
        "d/_metadata",
        "_k=1/cut.gz",
        "_k=1/cut.bz2",
    ]
    folder = each_storage(
        make_tree(
            dict.fromkeys(names + hidden_names, b"x"), name="_above/.it/[in] put%20é"
        )
    )
    assert_rows(read_lines(spark, folder).select("path"), [(name,) for name in names])


def test_accepts_single_file_input(spark, make_tree):
    folder = make_tree({"a b.txt": b"x", "other.txt": b"y"})
    assert_rows(read_lines(spark, f"{folder}/a b.txt").drop("pos"), [("a b.txt", "x")])


def test_accepts_glob_pattern_input(spark, make_tree):
    excluded_files = dict.fromkeys(["other/c", ".g-3/d", "_g-4/e", ".g-5"], b"z")
    folder = make_tree({"seg-1/a": b"x", "seg-2/deep/b": b"y", **excluded_files})
    assert_rows(
        read_lines(spark, f"{folder}/*g-?").drop("pos"),
        [("seg-1/a", "x"), ("seg-2/deep/b", "y")],
    )


def test_line_numbers_and_links_do_not_depend_on_splits_or_codecs(
    spark, make_tree, each_plan
):
    text = generate_random_text(6000, 80)
    files = {
        "a": BOM + text,
        "b.bz2": bz2.compress(text, 1),
        "c.gz": gzip.compress(text),
        "d": b"x",
    }
    folder = make_tree(files)
    expected = [
        (path, *line)
        for path in list(files)[:3]
        for line in enumerate(parse_records(text), start=1)
    ]
    conf_overrides = {
        "spark.sql.files.maxPartitionBytes": 30_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 100,
    }
    with overridden(spark, conf_overrides):
        assert_rows(read_numbered_lines(spark, folder), [*expected, ("d", 1, "x")])
        assert_rows(
            search_files(CrawlFiles(spark, folder), "").select("link"),
            [("first",)] * 3 + [("x",)],
        )


@pytest.mark.parametrize(
    "options",
    [
        {"delimiter": "</p>"},
        {"max_line_bytes": 8},
        {"delimiter": "</p>", "max_line_bytes": 20},
    ],
    ids=str,
)
def test_reads_records_across_split_boundaries(spark, make_tree, each_plan, options):
    text = generate_random_text(600, 12, ends=(b"\n", b"\r\n", b"\r", b"</p>"))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        assert collect_sorted_lines(
            read_lines(spark, make_tree({"a": text}), **options)
        ) == parse_records(text, **options)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\n", b"\r", b"#", b"</p>", b"</", b"\xff", BOM]),
        max_size=40,
    ).map(b"".join),
    st.sampled_from([None, "</p>", "\n\n", "##", "#"]),
    st.none() | st.integers(1, 9),
    st.integers(1, 12),
)
def test_block_splitting_preserves_records(
    data, delimiter, max_line_bytes, block_bytes
):
    def parse_block(block: bytes) -> tuple[list[str], int]:
        text = block.removeprefix(BOM)
        return parse_records(text, delimiter, max_line_bytes or len(data) + 1), len(
            parse_records(text, delimiter)
        )

    blocks = split_into_blocks(
        map(bytes, batched(data, block_bytes)),
        block_bytes,
        (delimiter or "").encode(),
        max_line_bytes,
    )
    parsed_blocks = [parse_block(block) for block, _ in blocks]
    assert (
        [record for records, _ in parsed_blocks for record in records],
        sum(count for _, count in parsed_blocks),
    ) == parse_block(data)


@pytest.mark.parametrize("delimiter", ["</p>", "\n\n", "##"])
@pytest.mark.parametrize(
    ("small_file_bytes", "cut_bytes"),
    [(0, 37), (0, 4000), (2**20, 101), (2**20, 2**20)],
)
def test_delimited_records_do_not_depend_on_size_settings_or_codecs(
    spark, make_tree, delimiter, small_file_bytes, cut_bytes
):
    text = generate_random_text(
        400,
        9,
        ends=[
            token * count for token in (b"\n", b"#", b"</p>") for count in range(1, 6)
        ],
    )
    files = {
        "a": text,
        "b.bz2": bz2.compress(text),
        "c.gz": gzip.compress(text),
        "d.deflate": zlib.compress(text),
    }
    size_overrides = dict.fromkeys(
        [BLOCK_BYTES.name, "spark.sql.files.maxPartitionBytes"], cut_bytes
    )
    with overridden(spark, {SMALL_FILE_BYTES.name: small_file_bytes, **size_overrides}):
        assert (
            collect_sorted_lines(
                read_lines(spark, make_tree(files), delimiter=delimiter)
            )
            == parse_records(text, delimiter) * 4
        )


@pytest.mark.parametrize(
    "options",
    [
        {"delimiter": "</p>"},
        {"max_line_bytes": 4},
        {"delimiter": "</p>", "max_line_bytes": 7},
    ],
    ids=str,
)
def test_handles_split_boundary_at_any_byte_offset(spark, make_tree, options):
    rng = random.Random(5)
    fragments = [
        b"a",
        b"bc",
        b"\n",
        b"\r",
        b"\r\n",
        b"</p>",
        b"</p>",
        b"</",
        b"\xff",
        BOM,
    ]
    files = {f"{i:02d}": b"".join(rng.choices(fragments, k=9)) for i in range(40)}
    files |= {
        f"x{offset}{size}": b"a" * offset + b"</p>" + b"b" * size
        for offset in range(8)
        for size in (0, 1, 6)
    }
    with overridden(
        spark, {SMALL_FILE_BYTES.name: 0, "spark.sql.files.maxPartitionBytes": 7}
    ):
        actual = collect_sorted_lines(read_lines(spark, make_tree(files), **options))
    assert actual == [
        line
        for data in files.values()
        for line in parse_records(data.removeprefix(BOM), **options)
    ]


def test_lines_at_or_above_limit_are_dropped_not_truncated(spark, make_tree):
    rng = random.Random(1)
    lines = b"".join(
        b"cat" + rng.randbytes(48).hex()[:95].encode() + b"\r\n" for _ in range(5000)
    )
    folder = make_tree(
        {"a.bz2": bz2.compress(lines + b"kept", 1), "b": BOM + b"x" * 303 + b"\nkept\n"}
    )
    for split_bytes in (100, 50_000):
        with overridden(
            spark,
            {
                SMALL_FILE_BYTES.name: 0,
                "spark.sql.files.maxPartitionBytes": split_bytes,
            },
        ):
            assert collect_sorted_lines(
                read_lines(spark, folder, max_line_bytes=100)
            ) == ["kept", "kept"]


def test_unrecognized_extensions_are_read_as_plain_text(spark, make_tree, each_plan):
    names = [
        f"a.{extension}"
        for extension in "snappy lz4 zst zstd gzip GZ BZ2 Deflate _COPYING_ crc".split()
    ]
    folder = make_tree(dict.fromkeys(names, b"cat\n"))
    assert_rows(
        read_lines(spark, folder).drop("pos"), [(name, "cat") for name in names]
    )


def test_large_directory_tree_is_listed_in_parallel(spark, make_tree, mounted):
    names = [f"{i % 3}/{i % 5}/{i}" for i in range(30)]
    folder = mounted(make_tree(dict.fromkeys(names, b"x")))
    with overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": 2}
    ):
        assert_rows(read_pages(spark, folder), [(name, "x") for name in names])


def test_reads_unfinished_copies_unless_configured_to_skip(
    spark, make_tree, each_storage
):
    unfinished_copies = ["new/[a], b._COPYING_", "c._COPYING_"]
    folder = each_storage(
        make_tree(dict.fromkeys([*unfinished_copies, "_work/d._COPYING_", "e"], b"x"))
    )
    assert_rows(
        read_lines(spark, folder).select("path"),
        [(name,) for name in [*unfinished_copies, "e"]],
    )
    with overridden(spark, {"spark.pagesift.skipUnfinishedCopies": "true"}):
        assert_rows(read_lines(spark, folder).select("path"), [("e",)])


def test_accepts_colon_in_input_path_and_file_name(spark, make_tree, each_plan):
    folder = make_tree({"host:80/a:b": b"x", "other/c._COPYING_": b"y"})
    assert_rows(read_lines(spark, f"{folder}/host:80").drop("pos"), [("a:b", "x")])


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"delimiter": "i"},
        {"delimiter": "aab"},
        {"max_line_bytes": 5},
        {"delimiter": "€", "max_line_bytes": 9},
    ],
    ids=str,
)
def test_link_is_first_line_regardless_of_read_options(
    spark, make_tree, each_plan, options
):
    texts = {
        "short": b"link\r\ncat",
        "long": BOM + BOM + b"li\xffnk" * 400 + "\rcat\n€cat€aaab".encode(),
    }
    compressors = {"": bytes, ".gz": gzip.compress, ".bz2": bz2.compress, ".zst": bytes}
    folder = make_tree(
        {
            name + extension: compress(text)
            for name, text in texts.items()
            for extension, compress in compressors.items()
        }
    )
    expected = []
    for name, text in ((name, text.removeprefix(BOM)) for name, text in texts.items()):
        valid_records, all_records = parse_records(text, **options), parse_records(
            text, options.get("delimiter")
        )
        counts = (
            sum("cat" in record for record in valid_records),
            len(valid_records),
            len(all_records) - len(valid_records),
        )
        expected += [
            (name + extension, parse_records(text)[0], *counts)
            for extension in compressors
            if counts[0]
        ]
    assert_rows(search_files(CrawlFiles(spark, folder), "cat", **options), expected)


def test_file_links_are_read_in_bounded_batches(spark, make_tree, each_plan):
    files = {
        "a": b"1\nx",
        "b.gz": gzip.compress(BOM + b"2\rx"),
        "c._COPYING_": b"3",
        "[d]": b"\n4",
        "cut.gz": b"\x1f",
    }
    folder = make_tree(files)
    paths_df = spark.createDataFrame(
        [(name,) for name in [*list(files)[:4], "a"]], "path string"
    )
    with overridden(spark, {NAMES_PER_SCAN.name: 3}):
        links_df = with_file_links(paths_df, concat(lit(f"file://{folder}/"), "path"))
    assert_rows(
        links_df,
        [("a", "1"), ("a", "1"), ("b.gz", "2"), ("c._COPYING_", "3"), ("[d]", "")],
    )


def test_line_limit_counts_final_terminator_in_split_bzip2_file(
    spark, make_tree, each_plan
):
    folder = make_tree(
        {"open.bz2": bz2.compress(b"a\nwxyz"), "ended.bz2": bz2.compress(b"wxyz\n")}
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 20}):
        assert_rows(
            read_lines(spark, folder, max_line_bytes=5).drop("pos"),
            [("open.bz2", "a"), ("open.bz2", "wxyz")],
        )


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("a.gz", gzip.compress(b"cat\n" * 99)[:-5]),
        ("a.deflate", zlib.compress(b"cat\n" * 99)[:-5]),
        ("a.bz2", bz2.compress(b"cat\n" * 99)[:-2]),
        ("a.bz2", bz2.compress(b"cat\n" * 99)[:5]),
        ("a.bz2", b"cat, but no archive"),
        *((f"a.{extension}", b"") for extension in ("gz", "bz2", "deflate")),
    ],
    ids=lambda value: value if isinstance(value, str) else f"{len(value)} bytes",
)
@pytest.mark.parametrize("small_file_bytes", [0, 2**20])
def test_read_fails_on_corrupt_file(spark, make_tree, name, content, small_file_bytes):
    folder = make_tree({name: content, "b.txt": b"cat"})
    with overridden(
        spark,
        {
            "spark.sql.files.ignoreCorruptFiles": "true",
            SMALL_FILE_BYTES.name: small_file_bytes,
        },
    ):
        with pytest.raises(Exception, match=name):
            count_hits_by_path(read_lines(spark, folder), "dog").collect()
        with pytest.raises(Exception, match=name):
            read_pages(spark, folder).collect()


def test_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / "missing"))
    for options in ({"delimiter": ""}, {"max_line_bytes": 0}):
        with pytest.raises(ValueError):
            read_lines(spark, str(tmp_path), **options)


def test_unpack_pack_round_trip_preserves_bytes(spark, tmp_path):
    files = {"a/b c/é.gz": b"left as it is", ".hidden": b"", "%20": b"\xff"}
    folder = tmp_path / "é %20"
    unpack_files(
        spark.createDataFrame(files.items(), "path string, content binary"), str(folder)
    )
    assert {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    } == files
    (folder / "empty/too").mkdir(parents=True)
    assert_rows(
        pack_files(spark, str(folder)).dropna().drop("modified_at"), files.items()
    )


@pytest.mark.parametrize("path", ["../outside", "/outside", "a/../../outside"])
def test_unpack_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(Exception, match="not a relative path"):
        unpack_files(
            spark.createDataFrame([(path, b"x")], "path string, content binary"),
            str(tmp_path / "inside"),
        )
    assert not list(tmp_path.rglob("outside"))
