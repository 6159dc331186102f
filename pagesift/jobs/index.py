"""Persistent inverted indexes, and searches that use them instead of scanning the crawl."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from pagesift.functions.text import is_word, page_postings, words
from pagesift.operators.joins import lookup_join
from pagesift.operators.matching import match_keywords
from pagesift.session import get_shuffle_partitions
from pagesift.sources.filesystem import replacing
from pagesift.sources.segments import (
    SEGMENT_BUCKETS,
    repartition_into_segments,
    write_segments,
)
from pagesift.sources.tables import read_parquet, write_parquet, write_table
from pagesift.workspace import checkpoint

_PARTITION_COLUMNS = ["buckets", "bucket"]
_LINES_PER_CHUNK = 1024


@dataclass(frozen=True)
class PageIndex:
    """Inverted index of ``(word, path, n, line_nos)``: each word's frequency and line numbers per page."""

    spark: SparkSession
    folder: str

    def build(self, pages: DataFrame) -> "PageIndex":
        """Overwrite the index. Postings are computed within each page's row and shuffled once, by bucket."""
        postings = pages.select("path", inline(page_postings("content")))
        _write_by_word(postings.select("word", "path", "n", "line_nos"), self.folder)
        return self

    def postings(self) -> DataFrame:
        return self._stored().drop(*_PARTITION_COLUMNS)

    def look_up(self, word: str) -> DataFrame:
        """Return a word's postings. Reads one bucket and skips row groups whose min/max range excludes the word."""
        in_bucket = col("bucket") == _hash_bucket(lit(word), col("buckets"))
        return (
            self._stored()
            .filter(in_bucket & (col("word") == word))
            .drop(*_PARTITION_COLUMNS)
        )

    def _stored(self) -> DataFrame:
        return _read_by_word(
            self.spark,
            self.folder,
            "word string, path string, n bigint, line_nos array<bigint>",
        )


@dataclass(frozen=True)
class LineIndex:
    """Inverted index for substring search, made up of ``(word, path, line_no)`` postings and their vocabulary.

    A keyword without separators can only occur inside a word. So a search scans the vocabulary, which is
    far smaller than the text, and then reads the postings of just the words that contain a keyword.
    """

    spark: SparkSession
    folder: str

    def build(self, feed: DataFrame) -> "LineIndex":
        """Overwrite the index. Postings are flat rows, so frequent words and large pages cannot create oversized rows.

        Lines are repartitioned into segments, whose postings are sorted and written without another shuffle. The few
        duplicate lines are kept, since searches count distinct lines anyway.
        """
        lines = repartition_into_segments(
            feed.select("path", "line_no", "line"),
            "path",
            expr(f"line_no DIV {_LINES_PER_CHUNK}"),
        )
        postings = lines.select(
            explode(array_distinct(words("line"))).alias("word"), "path", "line_no"
        )
        bucketed = postings.withColumn(
            "bucket", _hash_bucket(col("word"), lit(SEGMENT_BUCKETS))
        )
        with replacing(self.spark, self.folder) as target:
            write_segments(
                bucketed,
                f"{target}/postings/buckets={SEGMENT_BUCKETS}",
                ["word"],
                ["bucket"],
            )
            stored_postings = _read_by_word(
                self.spark, f"{target}/postings", "word string"
            )
            write_parquet(
                stored_postings.select("word", "bucket").distinct(),
                f"{target}/vocabulary",
            )
        return self

    def search(self, keywords: DataFrame) -> DataFrame:
        """Return ``(keyword_id, path, hits)`` for keywords that are a single word or a substring of one."""
        vocabulary = read_parquet(
            self.spark, "word string, bucket int", f"{self.folder}/vocabulary"
        )
        matched_words = match_keywords(
            vocabulary.withColumn("lines", array("word")),
            keywords.filter(is_word("keyword")),
        )
        matched_words = checkpoint(matched_words.select("word", "bucket", "keyword_id"))
        buckets = matched_words.agg(collect_set("bucket")).first()[0]
        postings = _read_by_word(
            self.spark,
            f"{self.folder}/postings",
            "word string, path string, line_no bigint",
        )
        lines = lookup_join(
            postings.filter(col("bucket").isin(buckets)),
            matched_words.drop("bucket"),
            ["word"],
        )
        # Deduplicate lines before the shuffle with a bitmap: one bit per line, 64 lines per row.
        line_blocks = lines.groupBy("keyword_id", "path", shiftright("line_no", 6))
        bitmaps = line_blocks.agg(
            expr("bit_or(shiftleft(1L, int(line_no & 63))) AS lines")
        )
        return bitmaps.groupBy("keyword_id", "path").agg(
            zeroifnull(F.sum(bit_count("lines"))).alias("hits")
        )


def _hash_bucket(word: Column, n_buckets: Column) -> Column:
    return pmod(xxhash64(word), n_buckets).cast("int")


def _write_by_word(postings: DataFrame, folder: str) -> DataFrame:
    """Write postings partitioned by word hash and sorted by word. The partition paths record the bucket count.

    The rebalance shuffle handles skew by splitting a very common word's bucket across as many tasks as needed.
    """
    n_buckets = lit(get_shuffle_partitions(postings.sparkSession))
    bucketed = postings.withColumn("bucket", _hash_bucket(col("word"), n_buckets)).hint(
        "rebalance", "bucket"
    )
    return write_table(
        bucketed.withColumn("buckets", n_buckets).sortWithinPartitions(
            *_PARTITION_COLUMNS, "word"
        ),
        folder,
        _PARTITION_COLUMNS,
    )


def _read_by_word(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return read_parquet(spark, f"{schema}, buckets int, bucket int", folder)
