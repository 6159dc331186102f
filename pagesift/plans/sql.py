"""Shared SQL fragments for the naive DuckDB reference implementations of the named queries."""


def strip_bom_sql(text: str) -> str:
    return rf"regexp_replace({text}, '^\x{{FEFF}}', '')"


def split_words_sql(text: str) -> str:
    return rf"list_filter(regexp_split_to_array({text}, '[ \t\n\r\f]'), lambda word: word != '')"


def extract_link_sql(content: str) -> str:
    return rf"regexp_extract({strip_bom_sql(content)}, '^[^\r\n]*')"


def utc_day_sql(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS date)"


def is_under_folder_sql(path: str, folder: str) -> str:
    return f"({path} = {folder} OR starts_with({path}, {folder} || '/'))"


def explode_lines_sql(pages: str) -> str:
    """Build SQL that explodes page content into lines, with ``link``, ``line_no``, ``line`` and ``n_bytes``."""
    return rf"""(
        SELECT * EXCLUDE (raw), rtrim(raw, chr(13) || chr(10)) AS line, strlen(raw) AS n_bytes
        FROM (
            SELECT * EXCLUDE (raws), unnest(raws) AS raw, generate_subscripts(raws, 1) AS line_no
            FROM (
                SELECT * EXCLUDE (content), {extract_link_sql("content")} AS link,
                       regexp_extract_all({strip_bom_sql("content")}, '[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+') AS raws
                FROM {pages})))"""


def single_keyword_sql(keyword: str) -> str:
    escaped_keyword = keyword.replace("'", "''")
    return f"(SELECT 0 AS keyword_id, '{escaped_keyword}' AS keyword)"


def scores(lines: str, keywords: str) -> str:
    """Build SQL that scores the matching pages for each keyword."""
    return f"""(
        SELECT keyword_id, keyword, link, path, count(*) AS hits, min(line_no) AS first_line_no,
               count(*) + if(contains(keyword, path), 5, 0) AS score
        FROM {lines} JOIN {keywords} ON contains(line, keyword)
        GROUP BY keyword_id, keyword, link, path)"""


def results(lines: str, keywords: str) -> str:
    """Build SQL that deduplicates each keyword's results by link, keeping the greatest path, and ranks them."""
    return f"""(
        SELECT *, rank() OVER (PARTITION BY keyword_id ORDER BY score DESC) AS rank
        FROM (
            SELECT * FROM {scores(lines, keywords)} WHERE link IS NOT NULL
            QUALIFY path = max(path) OVER (PARTITION BY keyword_id, link)))"""


def apply_changes_sql(changes: str) -> str:
    """Build SQL that applies the latest upsert or delete for each path to the crawl snapshot."""
    return f"""(
        SELECT path, host, fetched_at, content FROM crawl_pages ANTI JOIN {changes} USING (path)
        UNION ALL
        SELECT path, host, changed_at, content
        FROM (SELECT DISTINCT ON (path) * FROM {changes} ORDER BY path, changed_at DESC, change_id DESC)
        WHERE NOT deleted)"""


PAGE_LINES = explode_lines_sql("crawl_pages")

PAGE_WORDS = f"""(
    SELECT path, coalesce(host, '') AS host, fetched_at, unnest({split_words_sql(strip_bom_sql("content"))}) AS word
    FROM crawl_pages)"""

PAGE_WORD_COUNTS = f"(SELECT word, count(*) AS n FROM {PAGE_WORDS} GROUP BY word)"

FEED_LINES = """(
    SELECT *, max(line) FILTER (line_no = 1) OVER (PARTITION BY path) AS link
    FROM (SELECT DISTINCT * FROM crawl_lines WHERE line IS NOT NULL))"""

FEED_WORDS = f"(SELECT path, line_no, line, unnest({split_words_sql('line')}) AS word FROM {FEED_LINES})"

REQUESTS = "(SELECT DISTINCT *, nullif(rtrim(input_dir, '/'), '') AS folder FROM search_requests)"

RECRAWLED_PAGES = apply_changes_sql("crawl_changes")
