"""Tests that bzip2 corruption never causes silent data loss. All corruption is synthetic."""

import bz2
import random
from functools import cache
from itertools import count

import pytest

from pagesift.cli import main
from pagesift.session import NAMES_PER_SCAN, SMALL_FILE_BYTES, overridden
from pagesift.sources.bzip2_check import check_archives, summarize_splits
from pagesift.sources.file_scans import FileScans
from pagesift.sources.filesystem import Location
from pagesift.sources.text_files import read_lines
from tests.comparison import assert_rows

BLOCK_MAGIC_BITS = f"{0x314159265359:048b}"
LINES = [random.Random(seed).randbytes(12).hex() for seed in range(12_000)]
THREE_BLOCK_ARCHIVE = bz2.compress("\n".join(LINES[:11_000]).encode(), 1)
# A block header has a bitmap of the characters it uses. For these characters, the bitmap contains the block magic.
FALSE_MAGIC_ALPHABET = "\"#')/1347:=>ACFGIKLOPau"


def find_block_offsets(archive: bytes) -> list[int]:
    """Return the bit offset of each occurrence of the block magic."""
    bits = f"{int.from_bytes(archive):0{8 * len(archive)}b}"
    return [
        offset
        for offset in range(len(bits))
        if bits.startswith(BLOCK_MAGIC_BITS, offset)
    ]


def flip_bit(archive: bytes, bit: int) -> bytes:
    return (int.from_bytes(archive) ^ 1 << (8 * len(archive) - 1 - bit)).to_bytes(
        len(archive)
    )


def find_intact_archives(spark, input_dir: str):
    location = Location(spark, input_dir)
    checked_df = check_archives(FileScans(spark, [location.name], f"{location.uri}/"))
    return checked_df.filter("intact").select("path", "n_blocks")


def generate_repetitive_archive(seed: int) -> bytes:
    """Return a four-block archive that is only a few hundred bytes long."""
    return bz2.compress((f"{LINES[seed]}\n" * 14_000).encode(), 1)


@cache
def cut_in_its_checksum() -> bytes:
    """Return a stream whose checksum contains the record delimiter used by the integrity check."""
    return next(
        compressed
        for i in count()
        if b"\xfe\xff" in (compressed := bz2.compress(b"%d" % i, 1))[10:14]
    )


def test_valid_archives_pass_at_every_bit_alignment(spark, make_tree):
    files = {f"{seed}.bz2": generate_repetitive_archive(seed) for seed in range(20)}
    files |= {
        "empty.bz2": bz2.compress(b""),
        "streams.bz2": THREE_BLOCK_ARCHIVE
        + bz2.compress(b"")
        + generate_repetitive_archive(1)
        + THREE_BLOCK_ARCHIVE,
        "long.bz2": bz2.compress(b"cat dog\n" * 440_000, 1),
        "cut in a checksum.bz2": cut_in_its_checksum() * 3,
    }
    assert {
        start % 8 for archive in files.values() for start in find_block_offsets(archive)
    } == set(range(8))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert_rows(
            find_intact_archives(spark, make_tree(files)),
            [(name, len(find_block_offsets(data))) for name, data in files.items()],
        )


def test_detects_truncation_and_bit_flips_in_magic_or_checksum(spark, make_tree):
    intact = generate_repetitive_archive(1)
    bits = [start + bit for start in find_block_offsets(intact) for bit in range(80)]
    bits += [*range(24), *range(8 * len(intact) - 80, 8 * len(intact) - 7)]
    corrupted = [flip_bit(intact, bit) for bit in bits] + [
        intact[:size] for size in range(1, len(intact))
    ]
    corrupted += [
        corrupted[90] * 2,
        intact + corrupted[0],
        intact + intact[:4],
        intact + b"garbage",
        b"\xef\xbb\xbf" + intact,
    ]
    files = {f"{i}.bz2": archive for i, archive in enumerate(corrupted)}
    assert_rows(
        find_intact_archives(spark, make_tree({**files, "whole.bz2": intact})),
        [("whole.bz2", 4)],
    )


@pytest.mark.parametrize("small_file_bytes", [0, 2**30])
@pytest.mark.parametrize("block", [0, 1])
def test_corrupt_block_header_fails_every_job(
    spark, make_tree, tmp_path, capsys, block, small_file_bytes
):
    crawl_dir = make_tree(
        {
            "a.bz2": flip_bit(
                THREE_BLOCK_ARCHIVE, find_block_offsets(THREE_BLOCK_ARCHIVE)[block] + 20
            ),
            "b": b"link\ncat\n",
        }
    )
    with overridden(spark, {SMALL_FILE_BYTES.name: small_file_bytes}):
        for command, *args in (["search", "a"], ["count"], ["ingest"]):
            assert main([command, crawl_dir, str(tmp_path / command), *args]) == 1
            assert "a.bz2" in capsys.readouterr().err


@pytest.mark.parametrize("block", [0, 1, 2])
def test_corruption_inside_block_fails_split_read(spark, make_tree, block):
    input_dir = make_tree(
        {
            "a.bz2": flip_bit(
                THREE_BLOCK_ARCHIVE,
                find_block_offsets(THREE_BLOCK_ARCHIVE)[block] + 100,
            )
        }
    )
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": 40_000}
    ), pytest.raises(Exception, match="a.bz2"):
        read_lines(spark, input_dir).collect()


def test_reads_all_lines_from_concatenated_streams(spark, make_tree, each_plan):
    streams = b"".join(
        bz2.compress("".join(f"{line}\n" for line in LINES[part::3]).encode(), 1)
        for part in range(3)
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 40_000}):
        assert_rows(
            read_lines(spark, make_tree({"a.bz2": streams})).select("line"),
            [(line,) for line in LINES],
        )


def test_archive_split_under_default_config_is_fully_read_or_raises(spark, make_tree):
    stream = bz2.compress("".join(f"{line}\n" for line in LINES).encode(), 1)
    n_padding_streams = SMALL_FILE_BYTES.default // len(stream) // 2 + 1
    padding = stream * n_padding_streams
    corrupted = flip_bit(stream, find_block_offsets(stream)[1] + 20)
    lines_df = read_lines(spark, make_tree({"a.bz2": padding + stream + padding}))
    n_lines, n_splits = lines_df.selectExpr(
        "count(*)", "count(DISTINCT pos.block)"
    ).first()
    assert n_splits > 1
    assert n_lines == (2 * n_padding_streams + 1) * len(LINES)
    with pytest.raises(OSError, match="a.bz2"):
        read_lines(
            spark, make_tree({"a.bz2": padding + corrupted + padding}, "damaged")
        )


def test_reads_valid_archive_with_false_block_magic(spark, make_tree, each_plan):
    false_magic_archive = bz2.compress(f"{FALSE_MAGIC_ALPHABET}\n".encode())
    assert len(find_block_offsets(false_magic_archive)) == 2
    input_dir = make_tree(
        {
            "a.bz2": false_magic_archive,
            "b.bz2": false_magic_archive + bz2.compress(b"cat"),
        }
    )
    assert find_intact_archives(spark, input_dir).isEmpty()
    expected = [
        ("a.bz2", FALSE_MAGIC_ALPHABET),
        ("b.bz2", FALSE_MAGIC_ALPHABET),
        ("b.bz2", "cat"),
    ]
    with overridden(spark, {NAMES_PER_SCAN.name: 1}):
        assert_rows(read_lines(spark, input_dir).select("path", "line"), expected)


def test_false_block_magic_does_not_mask_corruption(spark, make_tree):
    false_magic_archive = bz2.compress(f"{FALSE_MAGIC_ALPHABET}\n".encode())
    corrupted = false_magic_archive + flip_bit(
        THREE_BLOCK_ARCHIVE, find_block_offsets(THREE_BLOCK_ARCHIVE)[1] + 20
    )
    with pytest.raises(OSError, match="b.bz2"):
        read_lines(spark, make_tree({"a.bz2": false_magic_archive, "b.bz2": corrupted}))


@pytest.mark.parametrize("split_bytes", [7, 60, 400])
def test_integrity_check_is_independent_of_split_boundaries(
    spark, make_tree, split_bytes
):
    delimiter_stream = cut_in_its_checksum()
    streams = [
        delimiter_stream,
        *[bz2.compress(b"cat")] * 3,
        delimiter_stream,
        delimiter_stream,
        bz2.compress(b""),
        generate_repetitive_archive(1),
        delimiter_stream,
    ]
    intact = b"".join(streams)
    files = {
        f"{start}-{bit}.bz2": flip_bit(intact, start + bit)
        for start in find_block_offsets(intact)
        for bit in (20, 79)
    }
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.maxPartitionNum": 8,
        },
    ):
        assert_rows(
            find_intact_archives(spark, make_tree({**files, "whole.bz2": intact})),
            [("whole.bz2", len(find_block_offsets(intact)))],
        )


def test_split_summary_size_is_bounded_regardless_of_stream_count(spark, make_tree):
    location = Location(
        spark,
        make_tree({"a.bz2": (bz2.compress(b"cat") * 9 + cut_in_its_checksum()) * 2000}),
    )
    with overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 200_000,
            "spark.sql.files.minPartitionNum": 1,
        },
    ):
        splits_df = summarize_splits(
            FileScans(spark, [location.name], f"{location.uri}/")
        )
        n_splits, max_entries = splits_df.selectExpr(
            "count(*)", "max(size(entries))"
        ).first()
    assert 1 < n_splits <= location.size() // 200_000 + 1
    assert max_entries <= 5
