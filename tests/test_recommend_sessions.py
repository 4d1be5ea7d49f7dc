"""Recommendations and visits against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from conftest import duck, rows_equal
from lakeworks.operators.sessions import host_visits, session_starts
from lakeworks.plans import movies, streams

START = dt.datetime(2024, 3, 1, 23, 0)


def plain_visits(hits, gap):
    out = []
    for host in {h for h, _, _ in hits}:
        visit = []
        for at, endpoint in sorted((t, e) for h, t, e in hits if h == host) + [(dt.datetime.max, "")]:
            if visit and (at - visit[-1][0]).total_seconds() > gap:
                seconds = int((visit[-1][0] - visit[0][0]).total_seconds())
                out.append((host, visit[0][0], seconds, len(visit), len({e for _, e in visit}),
                            len(visit) * 60 / seconds if seconds else None))
                visit = []
            visit.append((at, endpoint))
    return out


def test_visits_match_a_plain_scan_with_one_busy_host(spark):
    rng = random.Random(4)
    hits = [("busy", START + dt.timedelta(seconds=rng.randint(0, 40_000)), f"/{rng.randint(0, 9)}") for _ in range(900)]
    hits += [("busy", START + dt.timedelta(days=3), "/x")] * 40
    hits += [(f"h{rng.randint(0, 30)}", START + dt.timedelta(seconds=60 * rng.randint(0, 3000)), "/a") for _ in range(400)]
    df = spark.createDataFrame(hits, "host string, event_time timestamp_ntz, endpoint string")
    for gap in (30, 60, 1800):
        rows_equal(host_visits(df, gap).collect(), plain_visits(hits, gap))
    assert host_visits(df.limit(0)).collect() == []


def test_a_busy_host_is_spread_over_tasks(spark, monkeypatch):
    from lakeworks.operators import sessions
    folders = []
    made = sessions.job_dir
    monkeypatch.setattr(sessions, "job_dir", lambda *a: folders.append(made(*a)) or folders[-1])
    hits = spark.range(20_000).selectExpr("'one' AS host", "timestamp_ntz'2024-03-01' + make_dt_interval(0, 0, 0, id) AS t")
    assert session_starts(hits, "host", "t", 60).select("started_at").distinct().count() == 1
    sizes = [r["count"] for r in spark.read.parquet(folders[0]).groupBy("_session_range").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 5000


def test_visits_of_the_log(spark, sf001):
    got = streams.run_host_visits(spark, sf001).collect()
    rows_equal(got, duck(streams.HOST_VISITS_SQL, sf001, ["log_lines"]))


def test_recommendations_match_sql(spark, sf001):
    got = movies.run_recommend_movies(spark, sf001)
    assert got.columns == ["user_id", "rank", "movie_id", "predicted_rating", "support"]
    rows_equal(got.collect(), duck(movies.RECOMMEND_MOVIES_SQL, sf001, ["movie_ratings"]))


def plain_errors(rows, k, min_score, min_pairs):
    def kept(part):
        best = {}
        for user, movie, rating, at, _ in part:
            best[user, movie] = max(best.get((user, movie), (0, 0)), (at, rating))
        return {key: rating for key, (_, rating) in best.items()}

    out = []
    for fold in range(1, k + 1):
        base, test = kept(r for r in rows if r[4] != fold), kept(r for r in rows if r[4] == fold)
        by_user, sums, seen = defaultdict(dict), defaultdict(lambda: [0, 0, 0]), Counter()
        for (user, movie), rating in base.items():
            by_user[user][movie] = rating
        for rated in by_user.values():
            for a, x in rated.items():
                for b, y in rated.items():
                    if a != b:
                        seen[a, b] += 1
                        for i, v in enumerate((x * y, x * x, y * y)):
                            sums[a, b][i] += v
        near = {p: xy / math.sqrt(xx * yy) for p, (xy, xx, yy) in sums.items()
                if seen[p] > min_pairs and xy / math.sqrt(xx * yy) > min_score}
        mean, errors, plain = sum(base.values()) / len(base), [], []
        for (user, movie), rating in test.items():
            own = [(near[movie, m], r) for m, r in by_user[user].items() if (movie, m) in near]
            if own:
                errors.append(rating - sum(s * r for s, r in own) / sum(s for s, _ in own))
                plain.append(rating - mean)
        n = len(errors)
        out.append((fold, len(test), n, *([math.sqrt(sum(e * e for e in errors) / n), sum(map(abs, errors)) / n,
                                           math.sqrt(sum(e * e for e in plain) / n)] if n else [None] * 3)))
    return out


def test_fold_errors_match_a_plain_computation(spark):
    rng = random.Random(8)
    rows = [(rng.randint(1, 25), rng.randint(1, 12), rng.randint(1, 5), rng.randint(1, 900), rng.randint(1, 3))
            for _ in range(500)]
    folds = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, rated_at long, fold int")
    got = movies.recommender_errors(folds, 3, 0.8, 3).collect()
    assert all(r.predicted > 20 for r in got)
    rows_equal(got, plain_errors(rows, 3, 0.8, 3))
    none = movies.recommender_errors(folds, 3, 0.8, 500).collect()
    rows_equal(none, plain_errors(rows, 3, 0.8, 500))


def test_fold_errors_of_the_ratings(spark, sf001):
    rows = movies.run_recommender_fold_errors(spark, sf001).collect()
    assert sorted(r.fold for r in rows) == [1, 2, 3, 4, 5] and all(r.predicted <= r.test_ratings for r in rows)


def test_pair_sums_are_not_shuffled(spark, monkeypatch):
    """Blocks with many ratings: pairs outnumber ratings by far and stay in their group."""
    from lakeworks.operators import similarity
    monkeypatch.setattr(similarity, "GROUP", 50)
    ratings = spark.range(600).selectExpr("id % 30 AS user_id", "id DIV 30 AS movie_id", "id % 5 + 1 AS rating")
    pairs = similarity.item_similarity(ratings, ts=None, min_raters=2)
    assert "hashpartitioning(_at1" not in pairs._jdf.queryExecution().toString()
    rows = pairs.collect()
    assert len(rows) == 190 and all(r.movie1 < r.movie2 and r.co_raters == 30 for r in rows)


def test_passing_storage_removes_what_a_step_stored(spark):
    from pathlib import Path
    from lakeworks.session import job_dir, passing_storage
    kept = job_dir(spark, "kept")
    spark.range(3).write.parquet(kept)
    with passing_storage(spark):
        passing = job_dir(spark, "passing")
        spark.range(3).write.parquet(passing)
    plain = lambda folder: Path(folder.removeprefix("file:"))
    assert plain(kept).exists() and not plain(passing).exists()


def test_log_lines_are_parsed_before_copies_are_sought(spark):
    # made-up log lines, one of them delivered twice and one malformed
    line = 'a - - [01/Mar/2024:10:00:0{} +0000] "GET /x HTTP/1.1" 200 5'
    lines = spark.createDataFrame([(line.format(1),), (line.format(1),), (line.format(2),), ("bad",)], "line string")
    hits = streams.distinct_hits(lines)
    assert sorted(r.event_time.second for r in hits.collect()) == [1, 2]
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("regexp_replace")  # the plan lists the last step first
