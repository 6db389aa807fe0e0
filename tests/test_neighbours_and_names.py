"""Nearest places, similar names and hourly sketches against plain versions. All rows are made up, but for the last test."""

import math
import random

from pyspark.sql import functions as F

from quarry.plans import access_log, countries, nearby, traffic
from tests.compare import data_dir


def distance(a, b):
    (la, lo), (mb, mo) = (tuple(map(math.radians, p)) for p in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((la - mb) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((lo - mo) / 2) ** 2)))


def test_neighbours_on_the_globe(spark, monkeypatch):
    monkeypatch.setattr(nearby, "CROWD", 12)
    rnd = random.Random(1)
    places = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(60)]
    places += [(50 + rnd.uniform(-0.02, 0.02), 8 + rnd.uniform(-0.02, 0.02)) for _ in range(60)] + [(10.0, 10.0)] * 30
    places += [(-90.0, 0.0), (-89.99, 170.0), (0.0, 180.0), (0.0, -180.0), (0.001, -179.999), (90.0, 20.0), (90.0, -160.0)]
    odd = [(None, 1.0), (91.0, 0.0), (0.0, 181.0), (float("nan"), 0.0)]
    rows = [(i, *p, "x") for i, p in enumerate([*places, *odd])]
    found = nearby.nearest_places(spark.createDataFrame(rows, "id bigint, latitude double, longitude double, x string")).collect()
    expected = {}
    for i, p in enumerate(places):
        near = sorted((round(distance(p, q), 6), j) for j, q in enumerate(places) if i != j)[:3]
        expected |= {(i, rank + 1): (j, d) for rank, (d, j) in enumerate(near)}
    assert {(r.id, r.rank) for r in found} == set(expected)
    assert all(abs(r.distance_km - expected[r.id, r.rank][1]) < 1e-5 for r in found)
    assert {(r.id, r.rank): r.nearest_id for r in found if 120 <= r.id < 150} == {k: v[0] for k, v in expected.items() if 120 <= k[0] < 150}
    assert nearby.nearest_places(spark.createDataFrame(rows[:2], "id bigint, latitude double, longitude double, x string")).count() == 2


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rnd = random.Random(2)
    stems = ["Brazil", "Iran", "Côte d'Ivoire", "aaaaaaaaaa", "United Kingdom", "Mali", "", "abababababab", "Xx"]

    def spoilt(name):
        letters = list(name)
        for _ in range(rnd.randint(0, 3)):
            place = rnd.randint(0, len(letters))
            letters[place : place + rnd.randint(0, 1)] = rnd.choice(["", "a", "ô", "B"])
        return rnd.choice([str.upper, str, " {} ".format])("".join(letters))

    left, right = ({spoilt(rnd.choice(stems)) for _ in range(150)} for _ in range(2))
    table = lambda names: spark.createDataFrame([(n,) for n in [*names, None, "Brazil", "Brazil"]], "n string")
    found = {(r.name, r.other): r.errors for r in countries.similar_names(table(left), table(right)).collect()}
    plain = lambda name: name.strip(" ").lower()
    pairs = {(a, b): edits(plain(a), plain(b)) for a in left | {"Brazil"} for b in right | {"Brazil"}}
    assert found == {k: n for k, n in pairs.items() if n <= max(len(plain(k[0])), len(plain(k[1]))) // 5}


def test_clients_of_the_last_day(spark):
    hits = access_log.access_log_ingest(spark, data_dir("sf0.01")).where("ts is not null").select("client_ip", F.unix_timestamp("ts").alias("s")).collect()
    found = traffic.clients_last_24_hours(spark, data_dir("sf0.01")).select(F.unix_timestamp("hour").alias("s"), "hits", "clients_estimate").collect()
    assert {r.s for r in found} == {h.s // 3600 * 3600 for h in hits}
    for r in found:
        own = [h.client_ip for h in hits if r.s - 23 * 3600 <= h.s < r.s + 3600]
        assert r.hits == len(own) and abs(r.clients_estimate - len(set(own))) <= 0.05 * len(set(own))
