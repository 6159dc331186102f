"""Expressions over slash-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    call_function,
    coalesce,
    concat,
    endswith,
    lit,
    nullif,
    regexp_count,
    regexp_like,
    regexp_replace,
    rtrim,
    sequence,
    startswith,
    transform,
    when,
)

from pagesift.functions.text import Text

# Compression codec for each file extension.
CODECS = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}
NO_CODEC = "none"


def is_hidden(path: Text) -> Column:
    """Check whether the name of the file or any parent folder starts with ``_`` or ``.``."""
    return regexp_like(path, lit(r"(?:\A|/)[._]"))


def detect_codec(path: Text) -> Column:
    codec_matches = [
        when(endswith(path, lit(extension)), codec)
        for extension, codec in CODECS.items()
    ]
    return coalesce(*codec_matches, lit(NO_CODEC))


def qualified_name(path: Text) -> Column:
    """Normalize a fully qualified path to Hadoop's format: ``file:///a`` becomes ``file:/a``."""
    return regexp_replace(path, r"\A([^:/]+):///", "$1:/")


def normalize_folder(folder: Text) -> Column:
    """Strip trailing slashes from a folder path, returning null if the result is empty."""
    return nullif(rtrim(folder, lit("/")), lit(""))


def is_under_folder(path: Text, folder: Text) -> Column:
    """Check whether ``path`` is the folder or is inside it. ``a/bc`` is not under ``a/b``."""
    return startswith(concat(path, lit("/")), concat(folder, lit("/")))


def path_depth(path: Text) -> Column:
    return regexp_count(path, lit("/"))


def path_prefixes(path: Text) -> Column:
    """Return the path's prefix at each level: ``a``, ``a/b`` and ``a/b/c`` for ``a/b/c``.

    Exploding the prefixes lets Spark run a folder containment check as an equi-join.
    """
    levels = sequence(lit(1), path_depth(path) + 1)
    return transform(levels, lambda level: _path_prefix(path, level))


def parent_folders(path: Text) -> Column:
    """Return the root and every parent folder of a file: the empty string, ``a/`` and ``a/b/`` for ``a/b/c``."""
    prefixes = F.slice(path_prefixes(path), 1, path_depth(path))
    return array_prepend(
        transform(prefixes, lambda prefix: concat(prefix, lit("/"))), ""
    )


def _path_prefix(path: Text, n_segments: Column) -> Column:
    return call_function("substring_index", path, lit("/"), n_segments)
