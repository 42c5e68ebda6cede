"""Predefined queries that each apply one operator with standard settings to a full corpus table.

Where a result or its base columns can be expressed in SQL, the DuckDB equivalent follows the query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.decontamination import with_contamination
from trendmill.llm.fill_in_middle import restore_text, with_infilling
from trendmill.llm.licenses import Signature, load_builtin_signatures, with_licenses
from trendmill.llm.line_chunks import without_repeated_chunks
from trendmill.llm.main_text import with_main_text
from trendmill.llm.mixing import with_mixing_profile, with_selection
from trendmill.llm.near_duplicates import with_duplicate_classes
from trendmill.llm.personal_data import BASE_RECOGNIZERS, with_personal_data
from trendmill.llm.quality_classifier import fit_rule_ensemble, with_quality_scores
from trendmill.llm.quality_rules import learn_rules, with_quality_verdicts
from trendmill.llm.tables import read_corpus_table
from trendmill.llm.tokens import read_piece_scores, with_token_counts
from trendmill.llm.url_filter import ALLOW, BLOCK, create_rule_table, with_url_verdicts

# `license_scan` counts every occurrence of these literal phrases, even inside a longer statement.
BASE_SIGNATURES = (
    Signature("mit", 90, "license", "under the mit license"),
    Signature("apache-2", 90, "apache", "apache license version 2"),
    Signature("cc-by-nc", 70, "cc", "cc by nc"),
)

# The (host, path, verdict) rules applied by `url_verdicts`.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)

_ALPHANUMERIC_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a unigram model with the default vocabulary."""
    return with_token_counts(
        _read_document_texts(spark, data_dir), read_piece_scores()
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and selection flags for a rebalanced mix of half the tokens."""
    docs = with_mixing_profile(
        read_corpus_table(spark, data_dir, "documents"), keep_text=False
    )
    return with_selection(docs.select("doc_id", "source", "lang", "topic", "n_tokens"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the base or learned rule that rejects it, if any."""
    docs = _read_document_texts(spark, data_dir)
    rules = learn_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = with_quality_verdicts(docs, rules)
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step)
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's spans of personal data, with counts and a digest of the four base kinds."""
    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return with_personal_data(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("personal_data").alias("spans"),
        F.array_max("personal_data.score").alias("top_score"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence of each."""
    return without_repeated_chunks(_read_document_texts(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the word offsets of base signature matches."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    scanned = with_licenses(
        _read_document_texts(spark, data_dir),
        [*BASE_SIGNATURES, *load_builtin_signatures()],
    )
    base_matches = F.filter(
        "detections", lambda match: match["signature"] < len(BASE_SIGNATURES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _array_size(base_matches).alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(F.concat(base_matches["label"], "licenses")).alias("labels"),
        "score",
    )


BASE_LICENSES_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM placed),
phrases(phrase, name) AS (VALUES
    ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
    ('cc by nc ', 'cc-by-nc')),
found AS (SELECT doc_id, place, name FROM ahead JOIN phrases ON starts_with(four, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, holding out a third from training."""
    docs = _read_document_texts(spark, data_dir)
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_rule_ensemble(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    scored = with_quality_scores(docs, model)
    return scored.select("doc_id", is_holdout.alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, matching rule, and allow or block verdict."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return with_url_verdicts(pages, create_rule_table(spark, URL_RULES)).drop("url")


URL_RULE_MATCHES_SQL = f"""
WITH urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages),
rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))})
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and spans."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    spans = F.transform(
        "removal_spans", lambda span: F.concat_ws(":", span.start, span.end)
    )
    return with_contamination(_read_document_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(spans, ",").alias("removal_spans"),
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, unnest([words[n:n + 12] FOR n IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS onward
    FROM placed),
phrases AS (
    SELECT doc_id, place, onward[:width] AS phrase
    FROM ahead, (SELECT DISTINCT len(phrase) AS width FROM windows)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + len(phrase))) AS place
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using the retained document's ID as the `class_id`."""
    clustered = with_duplicate_classes(_read_document_texts(spark, data_dir))
    return clustered.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's FIM split and format, with hashes of the output and restored text."""
    return with_infilling(_read_document_texts(spark, data_dir)).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")
