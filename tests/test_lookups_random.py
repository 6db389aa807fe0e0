"""The three postcode rules against plain Python versions on random codes and dimensions, with
prefix keys, repeated keys, spaces, empty and null codes and regions."""

import random
import re
from collections import Counter

from quarry.plans import makerspaces as M


def _random_tables(seed):
    rnd = random.Random(seed)
    alphabet = ["A", "B", "1", "2", " ", "\t"]
    keys = ["".join(rnd.choice("AB12") for _ in range(rnd.randint(1, 3))) for _ in range(15)]
    keys += [k + " " + rnd.choice("AB") for k in keys[:2]]
    areas = [(i + 1, rnd.choice(keys), rnd.choice(["North", "South", "", None])) for i in range(30)]
    codes = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 7))) for _ in range(120)] + [None]
    spaces = [(i + 1, c) for i, c in enumerate(codes)]
    return spaces, areas


def _region_map(areas):
    last = {}
    for line_no, code, region in sorted(areas):
        last[code] = "" if region is None else region
    return last


def _exact(spaces, areas):
    m = _region_map(areas)
    return Counter(m.get(pc.split(" ")[0], "Unknown") for _, pc in spaces if pc)


def _prefix(spaces, areas):
    m = _region_map(areas)
    out = Counter()
    for _, pc in spaces:
        code = re.sub(r"[ \t\n\x0b\f\r]", "", pc or "")
        hit = next((m[code[:n]] for n in range(1, len(code) + 1) if code[:n] in m), "Unknown")
        out[hit] += 1
    return out


def _startswith(spaces, areas):
    out = Counter()
    for _, pc in spaces:
        matches = [region for _, key, region in areas if pc is not None and pc.startswith(key + " ")]
        for region in matches or [None]:
            out[region] += 1
    return out


def test_random_lookups_match_python(spark):
    for seed in range(3):
        spaces, areas = _random_tables(seed)
        s = spark.createDataFrame(spaces, "space_id bigint, postcode string")
        a = spark.createDataFrame(areas, "line_no bigint, postcode string, region string")
        got = {r.region: r.makerspaces for r in M.makerspaces_by_region_exact_of(s, a).collect()}
        assert got == dict(_exact(spaces, areas))
        got = {r.region: r.makerspaces for r in M.makerspaces_by_region_prefix_of(s, a).collect()}
        assert got == dict(_prefix(spaces, areas))
        got = {r.region: r.makerspaces for r in M.makerspaces_by_region_startswith_of(s, a).collect()}
        assert got == dict(_startswith(spaces, areas))
