"""Keyword search and word counts over crawled pages, on Apache Spark."""

from pagesift.jobs.ingest import compact_pages, ingest_lines
from pagesift.jobs.search import search_directory
from pagesift.jobs.word_count import count_directory
from pagesift.operators.ordering import with_rank
from pagesift.operators.search import page_lines, search_feed, search_pages
from pagesift.operators.standing import search_all
from pagesift.operators.words import tokenize, tokenize_pages, word_counts
from pagesift.session import build_session
from pagesift.sources.saved_text import read_pairs, write_pairs
from pagesift.sources.text_files import read_lines, read_pages

__version__ = "0.1.0"

__all__ = [
    "build_session",
    "compact_pages",
    "count_directory",
    "ingest_lines",
    "page_lines",
    "read_lines",
    "read_pages",
    "read_pairs",
    "search_all",
    "search_directory",
    "search_feed",
    "search_pages",
    "tokenize",
    "tokenize_pages",
    "with_rank",
    "word_counts",
    "write_pairs",
]
