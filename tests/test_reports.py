"""Reports derived from the point-in-time enrichment, against brute force over its rows."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from logtables.functions.protobuf import MOVIE, RATED_MOVIE, decode_message
from logtables.plans import enrichment
from tests.helpers import distinct_records, table_rows


@pytest.fixture(scope="module")
def pit(spark, odd):
    return enrichment.point_in_time_rating_join(spark, odd).collect()


def _titles(base):
    latest = {}
    for r in distinct_records(table_rows(os.path.join(base, "movie_log.parquet"))):
        if r["key"] is not None and (r["key"] not in latest or r["offset"] > latest[r["key"]]["offset"]):
            latest[r["key"]] = r
    titles = {}
    for k, r in latest.items():
        if r["value"] is not None and len(k) == 8:
            values, err = decode_message(r["value"], MOVIE)
            titles[int.from_bytes(k, "big", signed=True)] = None if err else values[1]
    return titles


def test_summary_top_and_decades(spark, odd, pit):
    per = defaultdict(list)
    for r in pit:
        per[r.movie_key].append(r.rating)
    titles = _titles(odd)
    expected = {}
    for k, rs in per.items():
        fin = [x for x in rs if math.isfinite(x)]
        expected[k] = (
            titles.get(k), len(rs), len(fin),
            sum(fin) / len(fin) if fin else None, min(fin) if fin else None, max(fin) if fin else None,
        )
    got = {r.movie_key: (r.title, r.ratings, r.scored, r.mean_rating, r.min_rating, r.max_rating)
           for r in enrichment.movie_rating_summary(spark, odd).collect()}
    assert got.keys() == expected.keys()
    for k, e in expected.items():
        g = got[k]
        assert g[:3] == e[:3] and g[4:] == e[4:]
        assert (g[3] is None and e[3] is None) or g[3] == pytest.approx(e[3])

    qualifying = sorted(
        ((k, e) for k, e in expected.items() if e[2] >= 50), key=lambda kv: (-kv[1][3], -kv[1][2], kv[0])
    )[:20]
    top = enrichment.top_movies_by_average(spark, odd).orderBy("rank").collect()
    assert [(r.rank, r.movie_key, r.scored) for r in top] == [(i + 1, k, e[2]) for i, (k, e) in enumerate(qualifying)]

    decades = defaultdict(list)
    for r in pit:
        decades[r.release_year - r.release_year % 10].append(r.rating)
    got_dec = {r.decade: (r.ratings, r.mean_rating) for r in enrichment.ratings_by_release_decade(spark, odd).collect()}
    assert got_dec.keys() == decades.keys()
    for d, rs in decades.items():
        fin = [x for x in rs if math.isfinite(x)]
        assert got_dec[d][0] == len(rs)
        assert (got_dec[d][1] is None and not fin) or got_dec[d][1] == pytest.approx(sum(fin) / len(fin))


def test_rated_log_laws(spark, odd, pit):
    by_pos = {(r.rating_partition, r.rating_offset): r for r in pit}
    replay = {(r.rating_partition, r.rating_offset): bytes(r.value) for r in enrichment.enrich_ratings_replay(spark, odd).collect()}
    encoded = {(r.rating_partition, r.rating_offset): bytes(r.value) for r in enrichment.encode_rated_movies(spark, odd).collect()}
    assert replay.keys() == by_pos.keys() == encoded.keys()
    assert replay == encoded
    for pos, r in by_pos.items():
        values, err = decode_message(replay[pos], RATED_MOVIE)
        assert err is None and values[:3] == [r.id, r.title, r.release_year]
        assert values[3] == r.rating or (values[3] != values[3] and r.rating != r.rating)
    decoded = {(r.rating_partition, r.rating_offset): (r.id, r.title, r.release_year)
               for r in enrichment.decode_rated_movie_log(spark, odd).collect()}
    assert decoded == {pos: (r.id, r.title, r.release_year) for pos, r in by_pos.items()}
