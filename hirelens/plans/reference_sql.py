"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the jobs.

Every statement reads the tables as views under their own names
(``raw_listings``, ``skills``, ``listing_updates``, ``index_pages``,
``detail_pages``, ``category_sources``). DuckDB's regexes have no lookaround,
so whole-word matching is written with explicit neighbours; decimal means use
scaled integers so that half-up rounding is exact.
"""

from __future__ import annotations

# Report window: the 90 days up to 2024-06-30.
LO = "DATE '2024-04-01'"
HI = "DATE '2024-06-30'"

STAGED = "staged AS (SELECT * FROM raw_listings WHERE id IS NOT NULL AND title IS NOT NULL)"

_W = r"[\pL\p{Nd}_]"
_NW = r"[^\pL\p{Nd}_]"


def _mentions(boundary: str) -> str:
    word_terms = (
        f"AND regexp_matches(skill, '^{_W}') AND regexp_matches(skill, '{_W}$')" if boundary == "word" else ""
    )
    return f"""mentions AS (
    SELECT l.id AS listing_id, l.date_posted, l.category AS listing_category,
           s.skill, s.category AS skill_category
    FROM staged l
    JOIN (SELECT skill, category FROM skills WHERE skill IS NOT NULL {word_terms}) s
      ON CASE WHEN contains(lower(translate(l.description_raw, 'İıſK', 'iisk')), lower(s.skill))
              THEN regexp_matches(l.description_raw, '(?i)(^|{_NW})' || regexp_escape(s.skill) || '($|{_NW})')
              ELSE false END
    WHERE l.description_raw IS NOT NULL
)"""


MENTIONS = _mentions("word")

FREQUENCY = """frequency AS (
    SELECT skill, skill_category, count(DISTINCT listing_id) AS listing_count,
           min(date_posted) AS first_seen, max(date_posted) AS last_seen
    FROM mentions GROUP BY skill, skill_category
)"""

TRENDS = """trends AS (
    SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start, skill, skill_category,
           count(DISTINCT listing_id) AS listing_count
    FROM mentions GROUP BY 1, 2, 3
)"""

HIRING = """hiring AS (
    SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start, category,
           count(DISTINCT id) AS listing_count
    FROM staged WHERE category IS NOT NULL AND date_posted IS NOT NULL GROUP BY 1, 2
)"""

PAIRS = """sm AS (SELECT DISTINCT listing_id, skill FROM mentions),
pair_rows AS (
    SELECT a.listing_id, a.skill AS skill_a, b.skill AS skill_b
    FROM sm a JOIN sm b ON a.listing_id = b.listing_id AND a.skill < b.skill
),
pairs AS (
    SELECT skill_a, skill_b, count(DISTINCT listing_id) AS cooccurrence_count
    FROM pair_rows GROUP BY 1, 2 HAVING count(DISTINCT listing_id) >= 2
)"""

# An amount and, apart from it, the letter that makes it thousands.
_AMOUNT = r"'(\d[\d,]*(?:\.\d+)?)(?:\s*([kK]))?'"

TOKENS = f"""amounts AS (
    SELECT id AS listing_id, date_posted, regexp_extract_all(salary_raw, {_AMOUNT}, 1) AS amount,
           regexp_extract_all(salary_raw, {_AMOUNT}, 2) AS thousands
    FROM staged
),
tokens AS (
    SELECT listing_id, date_posted, token_index,
           CAST(CAST(replace(amount[token_index], ',', '') AS DECIMAL(30,8))
                * if(coalesce(thousands[token_index], '') = '', 1, 1000) AS DECIMAL(20,4)) AS salary_value
    FROM amounts, LATERAL (SELECT unnest(range(1, len(amount) + 1)) AS token_index)
),
listing_pay AS (
    SELECT listing_id, date_posted, min(salary_value) AS salary_min, max(salary_value) AS salary_max,
           sum(CAST(salary_value * 10000 AS HUGEINT)) AS s10k, count(*) AS n
    FROM tokens GROUP BY listing_id, date_posted
),
coverage AS (
    SELECT count(*) AS total_listings,
           count(*) FILTER (WHERE regexp_matches(salary_raw, '[0-9]')) AS listings_with_salary
    FROM staged
)"""

# Mean of a listing's values, half-up at 6 places: (200 s + n) div 2n at scale 6.
LISTING_AVG = "CAST(CAST((200 * s10k + n) // (2 * n) AS DECIMAL(32,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(26,6))"

COVERAGE_PCT = """CASE WHEN total_listings = 0 THEN NULL ELSE
    CAST(CAST((20000 * CAST(listings_with_salary AS HUGEINT) + total_listings) // (2 * total_listings) AS DECIMAL(10,0))
         * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(5,2)) END"""

SKILL_PAY = f"""dm AS (SELECT DISTINCT listing_id, skill, skill_category FROM mentions),
skill_pay AS (
    SELECT dm.skill, dm.skill_category,
           min(p.salary_min) AS min_salary, max(p.salary_max) AS max_salary,
           sum(CAST(p.s10k AS HUGEINT) * CAST(100000000000000 AS HUGEINT) // p.n) AS q18, count(*) AS m,
           min(p.date_posted) AS first_seen, max(p.date_posted) AS last_seen
    FROM dm JOIN listing_pay p ON dm.listing_id = p.listing_id
    GROUP BY dm.skill, dm.skill_category
),
skill_salary AS (
    SELECT skill, skill_category,
           CAST(min_salary AS DECIMAL(20,4)) AS min_salary,
           CASE WHEN (2 * q18 + m * CAST(10000000000000000 AS HUGEINT)) // (2 * m * CAST(10000000000000000 AS HUGEINT))
                     >= CAST(1000000000000 AS HUGEINT) THEN NULL
                ELSE CAST(CAST((2 * q18 + m * CAST(10000000000000000 AS HUGEINT))
                          // (2 * m * CAST(10000000000000000 AS HUGEINT)) AS DECIMAL(14,0))
                     * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS avg_salary,
           CAST(max_salary AS DECIMAL(20,4)) AS max_salary,
           first_seen, last_seen,
           (SELECT {COVERAGE_PCT} FROM coverage) AS coverage_pct
    FROM skill_pay
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


SCAN_LISTINGS_SQL = "SELECT * FROM raw_listings"
LOAD_LEXICON_SQL = "SELECT skill, category FROM skills"
STAGE_LISTINGS_SQL = _with(STAGED) + "SELECT * FROM staged"
LISTINGS_IN_DATE_RANGE_SQL = _with(STAGED) + (
    f"SELECT id, title, category, date_posted FROM staged WHERE date_posted BETWEEN {LO} AND {HI}"
)
MATCH_SKILLS_SQL = _with(STAGED, MENTIONS) + "SELECT * FROM mentions"
MATCH_SKILLS_SYMBOL_BOUNDARY_SQL = _with(STAGED, _mentions("symbol")) + "SELECT * FROM mentions"
DISTINCT_MENTIONS_SQL = _with(STAGED, MENTIONS) + (
    "SELECT DISTINCT listing_id, skill, skill_category, date_posted FROM mentions"
)
SKILL_FREQUENCY_SQL = _with(STAGED, MENTIONS, FREQUENCY) + "SELECT * FROM frequency"
WEEKLY_TRENDS_SQL = _with(STAGED, MENTIONS, TRENDS) + "SELECT * FROM trends"
CATEGORY_HIRING_SQL = _with(STAGED, HIRING) + "SELECT * FROM hiring"
COMPANY_HIRING_SQL = _with(STAGED) + """SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start, company,
    count(DISTINCT id) AS listing_count
FROM staged WHERE company IS NOT NULL AND date_posted IS NOT NULL GROUP BY 1, 2"""
SKILL_TRENDS_BY_CATEGORY_SQL = _with(STAGED, MENTIONS) + """SELECT CAST(date_trunc('week', date_posted) AS DATE) AS week_start,
    listing_category, skill, skill_category, count(DISTINCT listing_id) AS listing_count
FROM mentions WHERE date_posted IS NOT NULL AND listing_category IS NOT NULL GROUP BY 1, 2, 3, 4"""
CATEGORY_TOTALS_SQL = _with(STAGED, HIRING) + (
    f"SELECT category, sum(listing_count) AS listing_count FROM hiring "
    f"WHERE week_start BETWEEN {LO} AND {HI} GROUP BY category"
)
SKILL_PAIRS_SQL = _with(STAGED, MENTIONS, PAIRS) + "SELECT listing_id, skill_a, skill_b FROM pair_rows"
SKILL_COOCCURRENCE_SQL = _with(STAGED, MENTIONS, PAIRS) + "SELECT * FROM pairs"
BOUNDS = """bounds AS (
    SELECT min(cooccurrence_count) AS min_count, max(cooccurrence_count) AS max_count,
           CASE WHEN min(cooccurrence_count) IS NULL THEN NULL
                ELSE greatest(min(cooccurrence_count), 2) END AS default_threshold
    FROM pairs
)"""
COOCCURRENCE_BOUNDS_SQL = _with(STAGED, MENTIONS, PAIRS, BOUNDS) + "SELECT * FROM bounds"
COOCCURRENCE_REPORT_SQL = _with(STAGED, MENTIONS, PAIRS, BOUNDS) + """SELECT
    CAST(row_number() OVER (ORDER BY cooccurrence_count DESC, skill_a, skill_b) AS INTEGER) AS rank,
    skill_a, skill_b, cooccurrence_count
FROM pairs WHERE cooccurrence_count >= (SELECT default_threshold FROM bounds)"""
MIRROR = """mirror AS (
    SELECT skill_a AS skill_x, skill_b AS skill_y, cooccurrence_count FROM pairs
    UNION ALL SELECT skill_b, skill_a, cooccurrence_count FROM pairs
)"""
AXIS = """axis AS (SELECT skill_a AS skill FROM pairs UNION SELECT skill_b FROM pairs)"""
MIRROR_PAIRS_SQL = _with(STAGED, MENTIONS, PAIRS, MIRROR) + "SELECT * FROM mirror"
MATRIX_AXIS_SQL = _with(STAGED, MENTIONS, PAIRS, AXIS) + (
    "SELECT skill, CAST(row_number() OVER (ORDER BY skill) AS INTEGER) AS position FROM axis"
)
COOCCURRENCE_MATRIX_SQL = _with(STAGED, MENTIONS, PAIRS, MIRROR, AXIS) + """SELECT r.skill AS row_skill,
    c.skill AS col_skill, coalesce(m.cooccurrence_count, 0) AS cooccurrence_count
FROM axis r CROSS JOIN axis c
LEFT JOIN mirror m ON m.skill_x = r.skill AND m.skill_y = c.skill"""
SALARY_TOKENS_SQL = _with(STAGED, TOKENS) + (
    "SELECT listing_id, date_posted, CAST(token_index AS INTEGER) AS token_index, salary_value FROM tokens"
)
LISTING_SALARY_SQL = _with(STAGED, TOKENS) + f"""SELECT listing_id, date_posted, salary_min,
    {LISTING_AVG} AS salary_avg, salary_max FROM listing_pay"""
SALARY_COVERAGE_SQL = _with(STAGED, TOKENS) + f"""SELECT total_listings, listings_with_salary,
    {COVERAGE_PCT} AS coverage_pct FROM coverage"""
SKILL_LISTING_SALARY_SQL = _with(STAGED, MENTIONS, TOKENS) + f"""SELECT DISTINCT m.listing_id, m.skill,
    m.skill_category, p.date_posted, p.salary_min, {LISTING_AVG} AS salary_avg, p.salary_max
FROM mentions m JOIN listing_pay p ON m.listing_id = p.listing_id"""
SKILL_SALARY_SQL = _with(STAGED, MENTIONS, TOKENS, SKILL_PAY) + "SELECT * FROM skill_salary"
_AVG_CENTS = """CASE WHEN (2 * q18 + m * CAST(10000000000000000 AS HUGEINT)) // (2 * m * CAST(10000000000000000 AS HUGEINT))
                 >= CAST(1000000000000 AS HUGEINT) THEN NULL
            ELSE CAST(CAST((2 * q18 + m * CAST(10000000000000000 AS HUGEINT))
                      // (2 * m * CAST(10000000000000000 AS HUGEINT)) AS DECIMAL(14,0))
                 * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END"""
SALARY_TRENDS_SQL = _with(STAGED, MENTIONS, TOKENS) + f""", dm AS (SELECT DISTINCT listing_id, skill, skill_category FROM mentions),
weekly AS (
    SELECT CAST(date_trunc('week', p.date_posted) AS DATE) AS week_start, dm.skill, dm.skill_category,
           sum(CAST(p.s10k AS HUGEINT) * CAST(100000000000000 AS HUGEINT) // p.n) AS q18, count(*) AS m
    FROM dm JOIN listing_pay p ON dm.listing_id = p.listing_id
    WHERE p.date_posted IS NOT NULL GROUP BY 1, 2, 3
)
SELECT week_start, skill, skill_category, {_AVG_CENTS} AS avg_salary, m AS priced_listings FROM weekly"""
SALARY_BY_CATEGORY_SQL = _with(STAGED, TOKENS) + """, by_category AS (
    SELECT s.category AS listing_category, min(p.salary_min) AS min_salary, max(p.salary_max) AS max_salary,
           sum(CAST(p.s10k AS HUGEINT) * CAST(100000000000000 AS HUGEINT) // p.n) AS q18, count(*) AS m
    FROM listing_pay p JOIN staged s ON s.id = p.listing_id
    WHERE s.category IS NOT NULL GROUP BY s.category
)
SELECT listing_category, CAST(min_salary AS DECIMAL(20,4)) AS min_salary,
       CASE WHEN (2 * q18 + m * CAST(10000000000000000 AS HUGEINT)) // (2 * m * CAST(10000000000000000 AS HUGEINT))
                 >= CAST(1000000000000 AS HUGEINT) THEN NULL
            ELSE CAST(CAST((2 * q18 + m * CAST(10000000000000000 AS HUGEINT))
                      // (2 * m * CAST(10000000000000000 AS HUGEINT)) AS DECIMAL(14,0))
                 * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(12,2)) END AS avg_salary,
       CAST(max_salary AS DECIMAL(20,4)) AS max_salary, m AS priced_listings
FROM by_category"""
SKILL_RANKINGS_SQL = _with(STAGED, MENTIONS, FREQUENCY) + f"""SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY listing_count DESC, skill, skill_category NULLS LAST) AS INTEGER)
           AS rank, skill, skill_category, listing_count
    FROM frequency WHERE last_seen BETWEEN {LO} AND {HI}) WHERE rank <= 30"""
SALARY_RANKINGS_SQL = _with(STAGED, MENTIONS, TOKENS, SKILL_PAY) + f"""SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC NULLS LAST, skill, skill_category NULLS LAST)
           AS INTEGER) AS rank, skill, skill_category, min_salary, avg_salary, max_salary, coverage_pct
    FROM skill_salary WHERE last_seen BETWEEN {LO} AND {HI}) WHERE rank <= 30"""
TOP_SKILLS_SQL = _with(STAGED, MENTIONS, TRENDS) + """SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY sum(listing_count) DESC, skill) AS INTEGER) AS rank,
           skill, sum(listing_count) AS total_count
    FROM trends GROUP BY skill) WHERE rank <= 5"""
TREND_SERIES_SQL = _with(STAGED, MENTIONS, TRENDS) + f"""SELECT t.* FROM trends t
WHERE t.week_start BETWEEN {LO} AND {HI} AND t.skill IN (
    SELECT skill FROM (
        SELECT skill, row_number() OVER (ORDER BY sum(listing_count) DESC, skill) AS r
        FROM trends WHERE week_start BETWEEN {LO} AND {HI} GROUP BY skill) WHERE r <= 5)"""
FILTER_WEEKLY_TRENDS_SQL = _with(STAGED, MENTIONS, TRENDS) + (
    "SELECT * FROM trends WHERE skill IN ('Python', 'SQL', 'Kubernetes')"
)
SKILL_OPTIONS_SQL = _with(STAGED, MENTIONS, TRENDS) + f"""SELECT skill,
    CAST(row_number() OVER (ORDER BY skill) AS INTEGER) AS position
FROM (SELECT DISTINCT skill FROM trends WHERE week_start BETWEEN {LO} AND {HI})"""
WEEKLY_SKILL_CHANGE_SQL = _with(STAGED, MENTIONS, TRENDS) + """, dated AS (SELECT * FROM trends WHERE week_start IS NOT NULL),
calendar AS (
    SELECT CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY)) AS DATE) AS week_start
    FROM dated
),
grid AS (
    SELECT c.week_start, k.skill, k.skill_category, coalesce(d.listing_count, 0) AS listing_count
    FROM (SELECT DISTINCT skill, skill_category FROM dated) k CROSS JOIN calendar c
    LEFT JOIN dated d ON d.week_start = c.week_start AND d.skill = k.skill
        AND d.skill_category IS NOT DISTINCT FROM k.skill_category
)
SELECT week_start, skill, skill_category, listing_count,
       lag(listing_count) OVER w AS previous_count,
       listing_count - lag(listing_count) OVER w AS change
FROM grid WINDOW w AS (PARTITION BY skill, skill_category ORDER BY week_start)"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw_listings"
    for c in (
        "id", "title", "company", "category", "date_posted", "url", "location_restriction",
        "salary_raw", "description_raw", "scraped_at",
    )
)
CHECK_UNIQUE_SQL = """SELECT 'raw_listings' AS table_name, 'id' AS column_name, count(*) AS failures
FROM (SELECT id FROM raw_listings WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'listing_updates', 'id', count(*)
FROM (SELECT id FROM listing_updates WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)"""
DATA_FRESHNESS_SQL = "SELECT max(scraped_at) AS last_updated, count(*) AS listings FROM raw_listings"
BACKFILL_QUEUE_SQL = """SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY scraped_at DESC NULLS FIRST, id) AS INTEGER) AS rank, id, url, scraped_at
    FROM raw_listings
    WHERE url IS NOT NULL AND (date_posted IS NULL OR salary_raw IS NULL OR description_raw IS NULL))
WHERE rank <= 100"""
LISTING_KEY_FROM_URL_SQL = """SELECT id, url_key, url_key = id AS matches_id FROM (
    SELECT id, string_split(regexp_replace(url, '/+$', ''), '/')[-1] AS url_key FROM raw_listings)"""

# White space as Python's str.strip() knows it.
_PY_SPACE = r"[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C\x1D\x1E\x{85}\x{2028}\x{2029}]"
SALARY_LINE_FROM_DESCRIPTION_SQL = rf"""SELECT id, list_filter(
    list_transform(string_split_regex(description_raw, '{_LINE_BREAK}'),
                   lambda x: regexp_replace(x, '^{_PY_SPACE}+|{_PY_SPACE}+$', '', 'g')),
    lambda x: x <> ''
         AND regexp_matches(x, '(?i)(salary|compensation|pay\s*range|base\s*pay|base\s*salary|ote|on[-\s]*target)')
         AND regexp_matches(x, '(?i)(\$|USD\s*)[\d,]'))[1] AS salary_line
FROM raw_listings"""

_TRIMMED_DATE = rf"regexp_replace(date_posted, '^{_PY_SPACE}+|{_PY_SPACE}+$', '', 'g')"
_GOOD_DATE = (
    f"(date_posted IS NULL OR (regexp_matches({_TRIMMED_DATE}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.*)?$') "
    f"AND try_strptime(substr({_TRIMMED_DATE}, 1, 10), '%Y-%m-%d') IS NOT NULL))"
)
REASONS = f"""reasons AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id' WHEN title IS NULL THEN 'null_title'
                   WHEN NOT {_GOOD_DATE} THEN 'bad_date' END AS reason
    FROM listing_updates
)"""
REJECT_INVALID_UPDATES_SQL = _with(REASONS) + "SELECT batch_id, seq, id, reason FROM reasons WHERE reason IS NOT NULL"

_VALUE_COLUMNS = (
    "title", "company", "category", "date_posted", "url", "location_restriction", "salary_raw", "description_raw",
)
_ORDER_KEY = "CAST(batch_id AS HUGEINT) * 4294967296 + seq"
COLLAPSE_LISTING_UPDATES_SQL = "SELECT id, " + ", ".join(
    f"arg_max({c}, {_ORDER_KEY}) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _VALUE_COLUMNS
) + (
    ", min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id, count(*) AS updates "
    "FROM listing_updates WHERE id IS NOT NULL GROUP BY id"
)
UNSEEN_LISTINGS_SQL = """SELECT id, min(batch_id) AS first_batch_id, count(*) AS rows
FROM listing_updates WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM raw_listings) GROUP BY id"""
COMMIT_BATCH_COUNTS_SQL = "SELECT batch_id, count(*) AS row_count FROM listing_updates GROUP BY batch_id"


def _merged(scraped_at: str) -> str:
    latest = ", ".join(
        (
            f"arg_max(CAST(substr({_TRIMMED_DATE}, 1, 10) AS DATE), {_ORDER_KEY}) FILTER (WHERE date_posted IS NOT NULL) AS date_posted"
            if c == "date_posted"
            else f"arg_max({c}, {_ORDER_KEY}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        )
        for c in _VALUE_COLUMNS
    )
    cols = ", ".join(f"coalesce(u.{c}, r.{c}) AS {c}" for c in _VALUE_COLUMNS)
    return _with(
        REASONS,
        f"upd AS (SELECT id, {latest}, max(arrived_at) AS last_arrival FROM reasons WHERE reason IS NULL GROUP BY id)",
    ) + f"""SELECT coalesce(u.id, r.id) AS id, {cols},
    CASE WHEN u.id IS NOT NULL THEN {scraped_at} ELSE r.scraped_at END AS scraped_at
FROM raw_listings r FULL OUTER JOIN upd u ON r.id = u.id"""


LOAD_LISTING_BATCHES_SQL = _merged("TIMESTAMP '2024-07-01 00:00:00'")
STREAM_LISTING_UPDATES_SQL = _merged("u.last_arrival")

_MARKERS = (
    "just a moment", "security verification", "checking your browser", "enable javascript",
    "cf-browser-verification", "challenge-platform", "ray id",
)
_BLOCKED = "(" + " OR ".join(f"contains(lower(html), '{m}')" for m in _MARKERS) + ")"
FETCHES = f"""fetches AS (
    SELECT 'index' AS page_kind, fetch_id, run_id, url, attempt, fetched_at, {_BLOCKED} AS blocked FROM index_pages
    UNION ALL
    SELECT 'detail', fetch_id, run_id, url, attempt, fetched_at, {_BLOCKED} FROM detail_pages
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY page_kind, run_id, url
                                 ORDER BY blocked, attempt, fetched_at, fetch_id) AS ok_rank,
              row_number() OVER (PARTITION BY page_kind, run_id, url
                                 ORDER BY attempt DESC, fetched_at DESC, fetch_id DESC) AS last_rank,
              count(*) OVER (PARTITION BY page_kind, run_id, url) AS attempts,
              bool_and(blocked) OVER (PARTITION BY page_kind, run_id, url) AS all_blocked
    FROM fetches
),
chosen AS (
    SELECT page_kind, run_id, url, fetch_id, attempt, blocked, attempts FROM ranked
    WHERE (NOT all_blocked AND ok_rank = 1) OR (all_blocked AND last_rank = 1)
)"""
FLAG_BLOCKED_PAGES_SQL = _with(FETCHES) + "SELECT page_kind, fetch_id, blocked FROM fetches"
PICK_PAGE_ATTEMPT_SQL = _with(FETCHES) + "SELECT * FROM chosen"
CRAWL_RUN_SUMMARY_SQL = _with(FETCHES) + """SELECT f.run_id,
    count(*) FILTER (WHERE page_kind = 'index') AS index_fetches,
    count(*) FILTER (WHERE page_kind = 'index' AND blocked) AS index_blocked,
    coalesce(max(c.index_unrecovered), 0) AS index_unrecovered,
    count(*) FILTER (WHERE page_kind = 'detail') AS detail_fetches,
    count(*) FILTER (WHERE page_kind = 'detail' AND blocked) AS detail_blocked,
    coalesce(max(c.detail_unrecovered), 0) AS detail_unrecovered,
    min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM fetches f LEFT JOIN (
    SELECT run_id, count(*) FILTER (WHERE page_kind = 'index' AND blocked) AS index_unrecovered,
           count(*) FILTER (WHERE page_kind = 'detail' AND blocked) AS detail_unrecovered
    FROM chosen GROUP BY run_id) c ON f.run_id = c.run_id
GROUP BY f.run_id"""
PAGE_FRONTIER_SQL = """SELECT source_id, category, slug, CAST(page_no AS INTEGER) AS page_no,
    'https://boards.example.net' || slug || '?page=' || CAST(page_no AS VARCHAR) AS url
FROM (SELECT source_id, category, unnest(slugs) AS slug, max_pages FROM category_sources WHERE max_pages >= 1) s,
     LATERAL (SELECT unnest(generate_series(1, s.max_pages)) AS page_no)"""

EMPTY_MART_CHECK_SQL = _with(STAGED, MENTIONS, FREQUENCY, TRENDS, HIRING, PAIRS, TOKENS, SKILL_PAY) + """
SELECT 'mart_skill_frequency' AS mart_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM frequency
UNION ALL SELECT 'mart_weekly_trends', count(*), count(*) = 0 FROM trends
UNION ALL SELECT 'mart_industry_hiring', count(*), count(*) = 0 FROM hiring
UNION ALL SELECT 'mart_skill_cooccurrence', count(*), count(*) = 0 FROM pairs
UNION ALL SELECT 'mart_skill_salary', count(*), count(*) = 0 FROM skill_salary"""

_NN = "SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS \"check\", count(*) FILTER (WHERE {c} IS NULL) AS failures FROM {v}"
_UQ = "SELECT '{t}' AS table_name, '{c}' AS column_name, 'unique' AS \"check\", count(*) AS failures FROM (SELECT {c} FROM {v} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"
_CHECKS = [
    ("raw_listings", "id", "unique", "raw_listings"), ("raw_listings", "id", "not_null", "raw_listings"),
    ("stg_listings", "id", "unique", "staged"), ("stg_listings", "id", "not_null", "staged"),
    ("stg_listings", "title", "not_null", "staged"),
    ("int_listing_skills", "listing_id", "not_null", "mentions"), ("int_listing_skills", "skill", "not_null", "mentions"),
    ("mart_skill_salary", "skill", "not_null", "skill_salary"),
    ("mart_skill_salary", "avg_salary", "not_null", "skill_salary"),
    ("mart_skill_salary", "coverage_pct", "not_null", "skill_salary"),
    ("mart_industry_hiring", "week_start", "not_null", "hiring"),
    ("mart_industry_hiring", "category", "not_null", "hiring"),
    ("mart_industry_hiring", "listing_count", "not_null", "hiring"),
    ("mart_skill_cooccurrence", "skill_a", "not_null", "pairs"),
    ("mart_skill_cooccurrence", "skill_b", "not_null", "pairs"),
    ("mart_skill_cooccurrence", "cooccurrence_count", "not_null", "pairs"),
    ("mart_weekly_trends", "week_start", "not_null", "trends"),
    ("mart_weekly_trends", "skill", "not_null", "trends"),
    ("mart_weekly_trends", "listing_count", "not_null", "trends"),
    ("mart_skill_frequency", "skill", "not_null", "frequency"),
    ("mart_skill_frequency", "skill", "unique", "frequency"),
    ("mart_skill_frequency", "listing_count", "not_null", "frequency"),
]
QUALITY_REPORT_SQL = _with(STAGED, MENTIONS, FREQUENCY, TRENDS, HIRING, PAIRS, TOKENS, SKILL_PAY) + "\nUNION ALL ".join(
    (_NN if check == "not_null" else _UQ).format(t=t, c=c, v=v) for t, c, check, v in _CHECKS
)


def reference_sql() -> dict[str, str]:
    """Reference SQL by job name."""
    return {
        "scan_listings": SCAN_LISTINGS_SQL,
        "load_lexicon": LOAD_LEXICON_SQL,
        "stage_listings": STAGE_LISTINGS_SQL,
        "listings_in_date_range": LISTINGS_IN_DATE_RANGE_SQL,
        "match_skills": MATCH_SKILLS_SQL,
        "match_skills_symbol_boundary": MATCH_SKILLS_SYMBOL_BOUNDARY_SQL,
        "distinct_mentions": DISTINCT_MENTIONS_SQL,
        "skill_frequency": SKILL_FREQUENCY_SQL,
        "weekly_trends": WEEKLY_TRENDS_SQL,
        "category_hiring": CATEGORY_HIRING_SQL,
        "category_totals": CATEGORY_TOTALS_SQL,
        "company_hiring": COMPANY_HIRING_SQL,
        "skill_trends_by_category": SKILL_TRENDS_BY_CATEGORY_SQL,
        "salary_by_category": SALARY_BY_CATEGORY_SQL,
        "salary_trends": SALARY_TRENDS_SQL,
        "skill_pairs": SKILL_PAIRS_SQL,
        "skill_cooccurrence": SKILL_COOCCURRENCE_SQL,
        "cooccurrence_bounds": COOCCURRENCE_BOUNDS_SQL,
        "cooccurrence_report": COOCCURRENCE_REPORT_SQL,
        "mirror_pairs": MIRROR_PAIRS_SQL,
        "matrix_axis": MATRIX_AXIS_SQL,
        "cooccurrence_matrix": COOCCURRENCE_MATRIX_SQL,
        "salary_tokens": SALARY_TOKENS_SQL,
        "listing_salary": LISTING_SALARY_SQL,
        "salary_coverage": SALARY_COVERAGE_SQL,
        "skill_listing_salary": SKILL_LISTING_SALARY_SQL,
        "skill_salary": SKILL_SALARY_SQL,
        "skill_rankings": SKILL_RANKINGS_SQL,
        "salary_rankings": SALARY_RANKINGS_SQL,
        "top_skills": TOP_SKILLS_SQL,
        "trend_series": TREND_SERIES_SQL,
        "filter_weekly_trends": FILTER_WEEKLY_TRENDS_SQL,
        "skill_options": SKILL_OPTIONS_SQL,
        "weekly_skill_change": WEEKLY_SKILL_CHANGE_SQL,
        "listing_key_from_url": LISTING_KEY_FROM_URL_SQL,
        "salary_line_from_description": SALARY_LINE_FROM_DESCRIPTION_SQL,
        "stream_listing_updates": STREAM_LISTING_UPDATES_SQL,
        "flag_blocked_pages": FLAG_BLOCKED_PAGES_SQL,
        "pick_page_attempt": PICK_PAGE_ATTEMPT_SQL,
        "crawl_run_summary": CRAWL_RUN_SUMMARY_SQL,
        "page_frontier": PAGE_FRONTIER_SQL,
        "empty_mart_check": EMPTY_MART_CHECK_SQL,
        "build_marts": EMPTY_MART_CHECK_SQL,
        "quality_report": QUALITY_REPORT_SQL,
    }
