"""Q&A clustering jobs over the ``postings`` table.

The pipeline scores answered questions, places each on a (language × spread,
best score) vector, seeds k-means reproducibly and profiles the clusters.
Equal vectors are collapsed into weights before the loop: the Lloyd rounds and
the profile then scan a table whose size is bounded by the distinct vectors,
not by the number of questions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clustering, sampling, threads
from ..operators.terms import LANGUAGES
from ..report import JobResult
from ..storage import checkpoint_base
from ..tables import read_table
from .kmeans import lloyd_integer

SPREAD = 50000
SEEDS_PER_LANGUAGE = 3


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postings")


def vectors_of(postings: DataFrame, spread: int = SPREAD, categories=LANGUAGES) -> DataFrame:
    return threads.category_vectors(threads.best_answer_score(postings), categories, spread)


def scored_once(postings: DataFrame) -> DataFrame:
    """``best_answer_score`` kept in a checkpoint, for jobs that read it several times."""
    checkpoint_base(postings.sparkSession)
    return threads.best_answer_score(postings).checkpoint()


def language_seeds(vectors: DataFrame, spread: int = SPREAD, per_group: int = SEEDS_PER_LANGUAGE,
                   categories=LANGUAGES, seed: int = 42) -> DataFrame:
    """``(cluster, question_id, x, y)``: ``per_group`` seeds per language, cluster = index × per_group + place.

    Fails when a language has fewer than ``per_group`` vectors.
    """
    grouped = vectors.withColumn("_cat", F.expr(f"x div {int(spread)}").cast("int"))
    picked = sampling.sample_per_group(grouped, "_cat", per_group, seed=seed, key="question_id")
    seeds = picked.select((F.col("_cat") * per_group + F.col("place")).cast("int").alias("cluster"),
                          "question_id", "x", "y")
    rows = seeds.collect()
    found = {}
    for r in rows:
        found[r.cluster // per_group] = found.get(r.cluster // per_group, 0) + 1
    short = [categories[i] for i in range(len(categories)) if found.get(i, 0) < per_group]
    if short:
        raise ValueError(f"languages with fewer than {per_group} answered questions: {short}")
    return seeds.sparkSession.createDataFrame(
        sorted(tuple(r) for r in rows), "cluster int, question_id long, x int, y int")


def _centroids(seeds: DataFrame, key: str = "cluster") -> list[tuple[int, list]]:
    return sorted((int(r[key]), [int(r.x), int(r.y)]) for r in seeds.collect())


def _weighted(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("x", "y").agg(F.count("*").alias("w"))


def cluster_questions_job(postings: DataFrame, categories=LANGUAGES, spread: int = SPREAD,
                          per_group: int = SEEDS_PER_LANGUAGE, max_rounds: int = 120, eta: float = 20,
                          sample: float | None = None, n_seeds: int | None = None) -> JobResult:
    """Score, vectorise, seed, cluster and profile.

    With ``sample`` the records are first thinned by ``sample_fraction`` and
    ``n_seeds`` seeds are drawn from all vectors by ``sample_exact``; otherwise
    ``per_group`` seeds are drawn from each language.
    """
    if sample is not None:
        postings = sampling.sample_fraction(postings, sample)
    scored = scored_once(postings)
    vectors = threads.category_vectors(scored, categories, spread)
    report = {"orphan_answers": threads.orphan_answer_count(postings),
              "untagged_questions": threads.untagged_count(scored, categories)}
    if n_seeds is not None:
        seeds = sampling.sample_exact(vectors, n_seeds).withColumnRenamed("pick", "cluster")
    else:
        seeds = language_seeds(vectors, spread, per_group, categories)
    weighted = _weighted(vectors)
    run = lloyd_integer(weighted, _centroids(seeds), max_rounds=max_rounds, eta=eta, weight="w")
    report.update(rounds=run.rounds, last_shift=run.last_shift)
    profile = clustering.cluster_profile(weighted, run.centroids, categories, spread, weight="w")
    return JobResult(profile, report).log("cluster_questions")


def cluster_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_questions_job(_postings(spark, tables_dir)).result


def cluster_questions_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_questions_job(_postings(spark, tables_dir), spread=1, sample=0.1, n_seeds=45).result


def group_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.group_answers(_postings(spark, tables_dir))


def best_answer_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.best_answer_score(_postings(spark, tables_dir))


def accepted_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.accepted_answers(_postings(spark, tables_dir))


def category_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    scored = threads.best_answer_score(_postings(spark, tables_dir))
    vectors = threads.category_vectors(scored, LANGUAGES, SPREAD)
    return JobResult(vectors, {"untagged_questions": threads.untagged_count(scored, LANGUAGES)}).log("category_vectors").result


def sample_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_fraction(_postings(spark, tables_dir), 0.1)


def sample_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.sample_exact(vectors_of(_postings(spark, tables_dir)), 45)


def sample_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_seeds(vectors_of(_postings(spark, tables_dir)))


def kmeans_integer(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = threads.category_vectors(scored_once(_postings(spark, tables_dir)), LANGUAGES, SPREAD)
    run = lloyd_integer(_weighted(vectors), _centroids(language_seeds(vectors)), weight="w")
    centroids = spark.createDataFrame([(c, p[0], p[1]) for c, p in run.centroids], "cluster int, x long, y long")
    return JobResult(centroids, {"rounds": run.rounds, "last_shift": run.last_shift}).log("kmeans_integer").result


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    vectors = threads.category_vectors(scored_once(_postings(spark, tables_dir)), LANGUAGES, SPREAD)
    return clustering.cluster_profile(_weighted(vectors), _centroids(language_seeds(vectors)),
                                      LANGUAGES, SPREAD, weight="w")


_LANG_VALUES = ", ".join(f"({i}, '{t}')" for i, t in enumerate(LANGUAGES))

SCORED_SQL = """
q AS (SELECT id AS question_id, max(tags) AS tags FROM postings WHERE posting_type = 1 GROUP BY id),
best AS (SELECT parent_id AS question_id, max(score) AS best_raw FROM postings
         WHERE posting_type = 2 AND parent_id IS NOT NULL GROUP BY parent_id),
scored AS (SELECT q.question_id, q.tags, greatest(best.best_raw, 0) AS best_score FROM q JOIN best USING (question_id))"""

VECTORS_SQL = f"""{SCORED_SQL},
langs(idx, tag) AS (VALUES {_LANG_VALUES}),
vectors AS (SELECT question_id, CAST(idx * 50000 AS INTEGER) AS x, CAST(best_score AS INTEGER) AS y
            FROM scored JOIN langs ON scored.tags = langs.tag)"""

GROUP_ANSWERS_SQL = """WITH q AS (SELECT id AS question_id, max(tags) AS tags FROM postings WHERE posting_type = 1 GROUP BY id),
a AS (SELECT DISTINCT parent_id, id, score FROM postings WHERE posting_type = 2 AND parent_id IS NOT NULL)
SELECT q.question_id, q.tags, count(*) AS n_answers, list_sort(list(a.id)) AS answer_ids,
       CAST(max(a.score) AS INTEGER) AS best_raw
FROM q JOIN a ON a.parent_id = q.question_id GROUP BY q.question_id, q.tags"""

BEST_ANSWER_SCORE_SQL = f"WITH {SCORED_SQL} SELECT question_id, tags, CAST(best_score AS INTEGER) AS best_score FROM scored"

CATEGORY_VECTORS_SQL = f"WITH {VECTORS_SQL} SELECT question_id, x, y FROM vectors"

SAMPLE_FRACTION_SQL = """SELECT DISTINCT posting_type, id, accepted_answer, parent_id, score, tags FROM postings
WHERE CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) < 429496730"""

SAMPLE_EXACT_SQL = f"""WITH {VECTORS_SQL}
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || CAST(question_id AS VARCHAR)), question_id) - 1 AS INTEGER) AS pick,
       question_id, x, y
FROM vectors ORDER BY md5('42:' || CAST(question_id AS VARCHAR)), question_id LIMIT 45"""

SEEDS_SQL = f"""{VECTORS_SQL},
seeds AS (SELECT CAST((x // 50000) * 3 + place AS INTEGER) AS cluster, question_id, x, y FROM (
  SELECT *, row_number() OVER (PARTITION BY x // 50000
                               ORDER BY md5('42:' || CAST(question_id AS VARCHAR)), question_id) - 1 AS place
  FROM vectors) WHERE place < 3)"""

SAMPLE_PER_GROUP_SQL = f"WITH {SEEDS_SQL} SELECT cluster, question_id, x, y FROM seeds"

CLUSTER_PROFILE_SQL = f"""WITH {SEEDS_SQL},
assigned AS (SELECT v.question_id, v.x, v.y,
                    arg_min(s.cluster, (CAST(v.x - s.x AS BIGINT) * (v.x - s.x) + CAST(v.y - s.y AS BIGINT) * (v.y - s.y)) * 100 + s.cluster) AS cluster
             FROM vectors v, seeds s GROUP BY v.question_id, v.x, v.y),
per_cat AS (SELECT cluster, x // 50000 AS cat, count(*) AS n FROM assigned GROUP BY cluster, cat),
top AS (SELECT cluster, arg_min(cat, -n * 100 + cat) AS cat, max(n) AS n, sum(n) AS size FROM per_cat GROUP BY cluster),
med AS (SELECT cluster, median(y) AS m FROM assigned GROUP BY cluster)
SELECT top.cluster, langs.tag AS label, 100.0 * top.n / top.size AS percent, CAST(top.size AS BIGINT) AS size,
       CAST(trunc(med.m) AS INTEGER) AS median
FROM top JOIN med USING (cluster) JOIN langs ON langs.idx = top.cat"""

ACCEPTED_ANSWERS_SQL = f"""WITH languages(language) AS (VALUES {", ".join(f"('{t}')" for t in LANGUAGES)}),
p AS (SELECT DISTINCT * FROM postings),
q AS (SELECT q.id, q.tags AS language, max(a.score) AS highest, max(CASE WHEN a.id = q.accepted_answer THEN a.score END) AS chosen
      FROM p q LEFT JOIN p a ON a.posting_type = 2 AND a.parent_id = q.id WHERE q.posting_type = 1 GROUP BY q.id, q.tags)
SELECT l.language, count(q.id) AS questions, count(highest) AS answered, count(chosen) AS accepted,
       count(*) FILTER (WHERE chosen >= highest) AS best,
       CASE WHEN count(chosen) > 0 THEN 100.0 * count(*) FILTER (WHERE chosen >= highest) / count(chosen) END AS percent
FROM languages l LEFT JOIN q USING (language) GROUP BY l.language"""
