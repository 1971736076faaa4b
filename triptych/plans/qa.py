"""Table-level question/answer and clustering queries over ``qa_postings`` and ``qa_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triptych.operators import clustering, threads
from triptych.plans.result_sql import SEEDS_CTE, VOCABULARY_CTE
from triptych.sources import postings as posting_lines
from triptych.sources.storage import fresh_path, quarantine, read_table, set_aside, shared_dir

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tag"]


def _postings(spark: SparkSession, tables_dir: str, with_time: bool = False) -> DataFrame:
    cols = POSTING_COLUMNS + (["posted_at"] if with_time else [])
    return read_table(spark, tables_dir, "qa_postings").select(*cols)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "qa_lines").select("line")


def _vectors(spark: SparkSession, tables_dir: str, spread: int = 50000) -> DataFrame:
    return threads.question_vectors(_postings(spark, tables_dir), spread=spread)


def _points(spark: SparkSession, tables_dir: str, spread: int = 50000) -> DataFrame:
    return clustering.weighted_points(_vectors(spark, tables_dir, spread))


def ingest_postings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed postings from the well-formed posting lines; malformed lines are set aside and counted.

    Only the malformed lines are written. The postings are a projection of the export.
    """
    lines = _lines(spark, tables_dir)
    set_aside(posting_lines.posting_line_errors(lines), out_dir or fresh_path(spark, "ingest_postings"))
    return posting_lines.ingest_postings(lines)


def posting_line_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Posting lines that cannot be parsed, written to a quarantine table and read back."""
    out = out_dir or fresh_path(spark, "posting_line_errors")
    set_aside(posting_lines.posting_line_errors(_lines(spark, tables_dir)), out)
    return quarantine(spark, out)


def split_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions keyed by id, answers keyed by question id."""
    return threads.split_postings(_postings(spark, tables_dir))


def join_questions_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every question row paired with each of its answer rows."""
    return threads.join_questions_answers(_postings(spark, tables_dir))


def group_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One thread row per answered question id."""
    return threads.group_threads(_postings(spark, tables_dir))


def best_answer_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best answer score per answered question record."""
    return threads.best_answer_score(_postings(spark, tables_dir))


def question_tag_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary position of each question's tag."""
    return threads.question_tag_index(_postings(spark, tables_dir))


def question_vectors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """(tag position x 50000, best answer score) per answered question record.

    The records dropped for a null or an unknown tag are counted and written to
    ``<out_dir>/dropped_records``.
    """
    out = out_dir or fresh_path(spark, "question_vectors")
    threads.dropped_vector_count(_postings(spark, tables_dir)).coalesce(1).write.json(f"{out}/dropped_records")
    return _vectors(spark, tables_dir)


def answers_per_question(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer rows per question id, zero included."""
    return threads.answers_per_question(_postings(spark, tables_dir))


def unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Question ids no answer points at."""
    return threads.unanswered_questions(_postings(spark, tables_dir))


def orphan_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers whose question is missing."""
    return threads.orphan_answers(_postings(spark, tables_dir))


def top_questions_by_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 questions with most answer rows."""
    return threads.top_questions_by_answers(_postings(spark, tables_dir), 20)


def tag_answer_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best-answer-score summary per language tag."""
    return threads.tag_answer_summary(_postings(spark, tables_dir))


def dangling_accepted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions whose accepted answer is not among their answers."""
    return threads.dangling_accepted_answers(_postings(spark, tables_dir))


def posting_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the postings feed."""
    return threads.posting_quality_report(
        read_table(spark, tables_dir, "qa_postings").select(*POSTING_COLUMNS, "posted_at"))


def answer_latency_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from question to first answer per language tag."""
    return threads.answer_latency_by_tag(_postings(spark, tables_dir, with_time=True))


def distinct_questions_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct question ids and answered-question ids."""
    return threads.distinct_questions_approx(_postings(spark, tables_dir))


def tag_score_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of best answer score per tag."""
    return clustering.tag_score_quantiles(_vectors(spark, tables_dir), 50000)


SEEDS = clustering.fixed_seeds(50000, 45)


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's nearest fixed seed centroid."""
    return clustering.nearest_centroid(_vectors(spark, tables_dir), SEEDS)


def centroid_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the vectors assigned to each fixed seed."""
    return clustering.centroid_means(_points(spark, tables_dir), SEEDS)


def centroid_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift of one update from the fixed seeds and whether it converged."""
    return clustering.centroid_shift(_points(spark, tables_dir), SEEDS, 20.0)


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update from the fixed seeds, per cluster."""
    return clustering.kmeans_step(_points(spark, tables_dir), SEEDS)


def _run(spark: SparkSession, tables_dir: str, spread: int = 50000):
    """K-means from the fixed seeds, and the checkpointed points that it ran on."""
    result = clustering.kmeans(_points(spark, tables_dir, spread), clustering.fixed_seeds(spread, 45), 20.0, 120)
    return result.points, result


def _run_on_vectors(spark: SparkSession, tables_dir: str):
    """The same for results per vector: the vectors are checkpointed, so questions and answers are joined once."""
    shared_dir(spark)
    vectors = _vectors(spark, tables_dir).checkpoint(eager=True)
    return vectors, clustering.kmeans(vectors, clustering.fixed_seeds(50000, 45), 20.0, 120)


def kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final centroids of k-means from the fixed seeds."""
    points, result = _run(spark, tables_dir)
    return clustering.kmeans_table(points, result)


def kmeans_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every k-means iteration from the fixed seeds, per centroid."""
    points, result = _run(spark, tables_dir)
    return clustering.kmeans_trace_table(points, result)


def kmeans_low_spread_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every k-means iteration with tag positions 10 apart, where clusters mix tags."""
    points, result = _run(spark, tables_dir, 10)
    return clustering.kmeans_trace_table(points, result)


def cluster_dominant_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant tag per cluster of the fixed-seed assignment."""
    return clustering.cluster_dominant_tag(_points(spark, tables_dir), SEEDS, 50000)


def cluster_score_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, mean and median score per cluster of the fixed-seed assignment."""
    return clustering.cluster_score_stats(_points(spark, tables_dir), SEEDS)


def cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the final k-means clusters."""
    points, result = _run(spark, tables_dir)
    return clustering.cluster_report(points, result.centroids, 50000)


def cluster_report_low_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report of the final k-means clusters with tag positions 10 apart."""
    points, result = _run(spark, tables_dir, 10)
    return clustering.cluster_report(points, result.centroids, 10)


def squared_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's squared distance to its nearest final k-means centroid (per-point distortion)."""
    vectors, result = _run_on_vectors(spark, tables_dir)
    return clustering.nearest_centroid(vectors, result.centroids)


def cluster_distortion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and squared-distance spread of each final k-means cluster."""
    points, result = _run(spark, tables_dir)
    return clustering.cluster_distortion(points, result.centroids)


def cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its final k-means cluster."""
    vectors, result = _run_on_vectors(spark, tables_dir)
    return clustering.cluster_assignments(vectors, result.centroids)


def sample_stratified(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three random vectors per tag."""
    return clustering.sample_stratified(_vectors(spark, tables_dir), 3, 42,
                                        strata=[i * 50000 for i in range(15)])


def sample_uniform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """45 random vectors (tag positions 10 apart) regardless of tag."""
    return clustering.sample_uniform(_vectors(spark, tables_dir, 10), 45, 42)


# SQL stating the expected result of each query above (see ``result_sql``).

_Q = "qs AS (SELECT * FROM qa_postings WHERE posting_type = 1)"
_A = "ans AS (SELECT * FROM qa_postings WHERE posting_type = 2 AND parent_id IS NOT NULL)"
_SCORED = f"""{_Q}, {_A},
records AS (SELECT DISTINCT posting_type, id, accepted_answer, parent_id, score, tag FROM qs),
best AS (SELECT parent_id, max(score) AS m FROM ans GROUP BY parent_id),
scored AS (SELECT r.id AS question_id, r.accepted_answer, r.parent_id, r.score AS question_score, r.tag,
                  CAST(greatest(b.m, 0) AS INTEGER) AS high_score
           FROM records r JOIN best b ON b.parent_id = r.id)"""
_VECTORS = f"""{_SCORED}, {VOCABULARY_CTE},
vectors AS (SELECT s.question_id, CAST(v.pos AS BIGINT) * {{spread}} AS x, CAST(s.high_score AS BIGINT) AS y
            FROM scored s JOIN vocab v ON v.term = s.tag)"""
_ASSIGNED = f"""{_VECTORS}, {SEEDS_CTE},
numbered AS (SELECT row_number() OVER () AS rid, * FROM vectors),
assigned AS (SELECT n.rid, n.question_id, n.x, n.y, s.cluster,
                    (n.x - s.cx) * (n.x - s.cx) + (n.y - s.cy) * (n.y - s.cy) AS squared_distance
             FROM numbered n JOIN seeds s ON true
             QUALIFY row_number() OVER (PARTITION BY n.rid ORDER BY squared_distance, s.cluster) = 1),
means AS (SELECT cluster, CAST(sum(x) // count(*) AS BIGINT) AS mx, CAST(sum(y) // count(*) AS BIGINT) AS my,
                 count(*) AS size FROM assigned GROUP BY cluster)"""


def _with_spread(sql: str, spread: int = 50000) -> str:
    return sql.replace("{spread}", str(spread))


SPLIT_POSTINGS_SQL = f"""
WITH {_Q}, {_A}
SELECT 'question' AS role, id AS key_id, id, accepted_answer, parent_id, score, tag FROM qs
UNION ALL
SELECT 'answer', parent_id, id, accepted_answer, parent_id, score, tag FROM ans
"""

JOIN_QUESTIONS_ANSWERS_SQL = f"""
WITH {_Q}, {_A}
SELECT q.id AS question_id, q.score AS question_score, q.tag, a.id AS answer_id, a.score AS answer_score
FROM qs q JOIN ans a ON a.parent_id = q.id
"""

GROUP_THREADS_SQL = f"""
WITH {_Q}, {_A}
SELECT q.id AS question_id, count(*) AS n_pairs, list(a.id ORDER BY a.id) AS answer_ids
FROM qs q JOIN ans a ON a.parent_id = q.id GROUP BY q.id
"""

BEST_ANSWER_SCORE_SQL = f"WITH {_SCORED} SELECT * FROM scored"

QUESTION_TAG_INDEX_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT p.id, p.tag, CAST(v.pos AS INTEGER) AS tag_index
FROM qa_postings p LEFT JOIN vocab v ON v.term = p.tag WHERE p.posting_type = 1
"""

QUESTION_VECTORS_SQL = _with_spread(f"WITH {_VECTORS} SELECT * FROM vectors")

ANSWERS_PER_QUESTION_SQL = """
WITH ids AS (SELECT DISTINCT id FROM qa_postings WHERE posting_type = 1),
counts AS (SELECT parent_id, count(*) AS n FROM qa_postings WHERE posting_type = 2 GROUP BY parent_id)
SELECT i.id AS question_id, coalesce(c.n, 0) AS n_answers FROM ids i LEFT JOIN counts c ON c.parent_id = i.id
"""

UNANSWERED_QUESTIONS_SQL = """
SELECT DISTINCT id AS question_id FROM qa_postings q WHERE posting_type = 1
AND NOT EXISTS (SELECT 1 FROM qa_postings a WHERE a.posting_type = 2 AND a.parent_id = q.id)
"""

ORPHAN_ANSWERS_SQL = """
SELECT id AS answer_id, parent_id, score FROM qa_postings a
WHERE posting_type = 2 AND parent_id IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM qa_postings q WHERE q.posting_type = 1 AND q.id = a.parent_id)
"""

TOP_QUESTIONS_BY_ANSWERS_SQL = f"""
WITH apq AS ({ANSWERS_PER_QUESTION_SQL})
SELECT CAST(row_number() OVER (ORDER BY n_answers DESC, question_id) AS INTEGER) AS rank, question_id, n_answers
FROM apq ORDER BY rank LIMIT 20
"""

TAG_ANSWER_SUMMARY_SQL = f"""
WITH {_SCORED}, {VOCABULARY_CTE}
SELECT s.tag, count(*) AS n_questions, count(*) FILTER (WHERE high_score = 0) AS n_zero,
       max(high_score) AS max_high_score, avg(high_score) AS mean_high_score
FROM scored s JOIN vocab v ON v.term = s.tag GROUP BY s.tag
"""

DANGLING_ACCEPTED_ANSWERS_SQL = """
SELECT DISTINCT id AS question_id, accepted_answer FROM qa_postings q
WHERE posting_type = 1 AND accepted_answer IS NOT NULL
AND NOT EXISTS (SELECT 1 FROM qa_postings a WHERE a.posting_type = 2 AND a.id = q.accepted_answer
                AND a.parent_id = q.id)
"""

POSTING_QUALITY_REPORT_SQL = f"""
WITH {VOCABULARY_CTE},
p AS (SELECT * FROM qa_postings),
d AS (SELECT DISTINCT * FROM p)
SELECT 'other_type' AS "check", count(*) AS n FROM p WHERE posting_type NOT IN (1, 2)
UNION ALL SELECT 'answer_without_parent', count(*) FROM p WHERE posting_type = 2 AND parent_id IS NULL
UNION ALL SELECT 'orphan_answer', count(*) FROM p a WHERE posting_type = 2 AND parent_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM p q WHERE q.posting_type = 1 AND q.id = a.parent_id)
UNION ALL SELECT 'question_with_parent', count(*) FROM p WHERE posting_type = 1 AND parent_id IS NOT NULL
UNION ALL SELECT 'question_without_tag', count(*) FROM p WHERE posting_type = 1 AND tag IS NULL
UNION ALL SELECT 'question_unknown_tag', count(*) FROM p WHERE posting_type = 1 AND tag IS NOT NULL
    AND tag NOT IN (SELECT term FROM vocab)
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM p) - (SELECT count(*) FROM d)
UNION ALL SELECT 'reused_id', count(*) FROM (SELECT id FROM d GROUP BY id HAVING count(*) >= 2)
"""

NEAREST_CENTROID_SQL = _with_spread(
    f"WITH {_ASSIGNED} SELECT question_id, x, y, cluster, squared_distance FROM assigned")

CENTROID_MEANS_SQL = _with_spread(
    f"WITH {_ASSIGNED} SELECT cluster, mx AS x, my AS y, size FROM means")

KMEANS_STEP_SQL = _with_spread(f"""
WITH {_ASSIGNED}
SELECT s.cluster, s.cx AS old_x, s.cy AS old_y, coalesce(m.mx, s.cx) AS new_x, coalesce(m.my, s.cy) AS new_y,
       coalesce(m.size, 0) AS size,
       (s.cx - coalesce(m.mx, s.cx)) * (s.cx - coalesce(m.mx, s.cx))
       + (s.cy - coalesce(m.my, s.cy)) * (s.cy - coalesce(m.my, s.cy)) AS shift
FROM seeds s LEFT JOIN means m ON m.cluster = s.cluster ORDER BY s.cluster
""")

CENTROID_SHIFT_SQL = f"""
WITH step AS ({KMEANS_STEP_SQL})
SELECT CAST(sum(shift) AS DOUBLE) AS shift, sum(shift) < 20 AS converged FROM step
"""

_TAG_COUNTS = """
by_tag AS (SELECT cluster, x, count(*) AS n FROM assigned GROUP BY cluster, x),
sizes AS (SELECT cluster, sum(n) AS size FROM by_tag GROUP BY cluster),
top AS (SELECT cluster, x, n FROM by_tag QUALIFY row_number() OVER (PARTITION BY cluster ORDER BY n DESC, x) = 1)"""

CLUSTER_DOMINANT_TAG_SQL = _with_spread(f"""
WITH {_ASSIGNED}, {_TAG_COUNTS}
SELECT t.cluster, v.term AS tag, CAST((100 * t.n) // s.size AS DOUBLE) AS tag_pct, CAST(s.size AS BIGINT) AS size
FROM top t JOIN sizes s USING (cluster) JOIN vocab v ON v.pos = t.x // {{spread}}
""")

CLUSTER_SCORE_STATS_SQL = _with_spread(f"""
WITH {_ASSIGNED}
SELECT cluster, count(*) AS size, CAST(sum(y) // count(*) AS BIGINT) AS mean_score,
       CAST(floor(quantile_cont(y, 0.5)) AS BIGINT) AS median_score
FROM assigned GROUP BY cluster
""")

BEST_ANSWER_SCORE_STREAM_SQL = """
WITH ids AS (SELECT DISTINCT id FROM qa_postings WHERE posting_type = 1)
SELECT a.parent_id AS question_id, CAST(greatest(max(a.score), 0) AS INTEGER) AS high_score,
       count(*) AS n_answer_rows
FROM qa_postings a JOIN ids i ON i.id = a.parent_id WHERE a.posting_type = 2 GROUP BY a.parent_id
"""

BEST_ANSWER_UPSERT_SQL = """
WITH ids AS (SELECT DISTINCT id FROM qa_postings WHERE posting_type = 1)
SELECT a.parent_id AS question_id, CAST(greatest(max(a.score), 0) AS INTEGER) AS high_score
FROM qa_postings a JOIN ids i ON i.id = a.parent_id WHERE a.posting_type = 2 GROUP BY a.parent_id
"""

DAILY_TAG_QUESTIONS_STREAM_SQL = f"""
WITH {VOCABULARY_CTE}
SELECT CAST(timezone('UTC', p.posted_at) AS DATE) AS day, p.tag, count(*) AS n_questions
FROM qa_postings p JOIN vocab v ON v.term = p.tag WHERE p.posting_type = 1 GROUP BY ALL
"""

_PARSED_POSTING_LINES = """
bodies AS (SELECT line, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
           FROM qa_lines),
fields AS (SELECT line, string_split(body, ',') AS f FROM bodies),
typed AS (SELECT line, len(f) AS nf, f[3] AS f3, f[4] AS f4, f[6] AS f6,
                 CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS posting_type,
                 CASE WHEN regexp_full_match(f[2], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS id,
                 CASE WHEN regexp_full_match(f[3], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[3]) AS BIGINT) END AS accepted_answer,
                 CASE WHEN regexp_full_match(f[4], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS parent_id,
                 CASE WHEN regexp_full_match(f[5], ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f[5]) AS INTEGER) END AS score
          FROM fields),
checked AS (SELECT *, coalesce(NOT (nf >= 5 AND posting_type IS NOT NULL AND id IS NOT NULL AND score IS NOT NULL
                                    AND (f3 = '' OR accepted_answer IS NOT NULL)
                                    AND (f4 = '' OR parent_id IS NOT NULL)), true) AS malformed
            FROM typed)"""

INGEST_POSTINGS_SQL = f"""
WITH {_PARSED_POSTING_LINES}
SELECT posting_type, id, accepted_answer, parent_id, score, nullif(f6, '') AS tag FROM checked WHERE NOT malformed
"""

POSTING_LINE_ERRORS_SQL = f"WITH {_PARSED_POSTING_LINES} SELECT line FROM checked WHERE malformed"

ANSWER_LATENCY_BY_TAG_SQL = f"""
WITH {VOCABULARY_CTE},
asked AS (SELECT id, tag, min(posted_at) AS asked FROM qa_postings
          WHERE posting_type = 1 AND tag IN (SELECT term FROM vocab) GROUP BY id, tag),
answered AS (SELECT parent_id, min(posted_at) AS first_answer FROM qa_postings
             WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
lat AS (SELECT q.tag, (epoch_us(a.first_answer) - epoch_us(q.asked)) / 3600000000.0 AS h
        FROM asked q JOIN answered a ON a.parent_id = q.id)
SELECT tag, count(*) AS n_questions, avg(h) AS mean_hours_to_first_answer,
       count(*) FILTER (WHERE h >= 0 AND h <= 24) AS n_within_day, count(*) FILTER (WHERE h < 0) AS n_answer_first
FROM lat GROUP BY tag
"""
