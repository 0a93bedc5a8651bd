"""Random small corpora: the champion table against a plain-Python implementation of its rules.

Every match here is generated for the test.
"""

from __future__ import annotations

import json
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from draftlens import jobs
from tests.builders import CATALOG_DDL, LINES_DDL, T0, champion_catalog_body, item_catalog_body, write_folder

ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
names = st.one_of(st.none(), st.sampled_from(["Ash", "Birch", "Cedar"]))
roles = st.one_of(st.none(), st.sampled_from(["DUO", "duo", "DUO ", "SOLO"]))
participant = st.one_of(st.none(), st.fixed_dictionaries({"championId": ids, "championName": names, "role": roles}))
ban = st.fixed_dictionaries({"championId": st.one_of(st.none(), st.integers(min_value=-1, max_value=7))})
team = st.fixed_dictionaries({"win": st.one_of(st.none(), st.booleans()), "bans": st.one_of(st.none(), st.lists(ban, max_size=3))})
match = st.fixed_dictionaries({
    "participants": st.one_of(st.none(), st.lists(participant, max_size=4)),
    "teams": st.one_of(st.none(), st.lists(team, max_size=2)),
})
CATALOG = [("A", "1", ["Mage", "Tank"]), ("B", "2", ["Tank"]), ("D", "4", []), ("E", "7", ["Fighter", "Mage", "X"])]


def expected_table(matches):
    picks = defaultdict(lambda: [0, 0])
    bans = defaultdict(lambda: [0, 0])
    for m in matches:
        for p in m["participants"] or []:
            p = p or {"championId": None, "championName": None, "role": None}
            cell = picks[(p["championId"], p["championName"])]
            cell[0] += p["role"] == "DUO"
            cell[1] += 1
        for t in m["teams"] or []:
            for b in t["bans"] or []:
                if b["championId"] is not None and b["championId"] > 0:
                    bans[b["championId"]][0] += t["win"] is True
                    bans[b["championId"]][1] += 1
    rows = []
    for (cid, name), (duo, pick) in picks.items():
        win, ban_ = bans.get(cid, [0, 0]) if cid is not None else (0, 0)
        rows.append([0 if cid is None else cid, name, duo, pick, win, ban_])
    picked = {cid for cid, _ in picks if cid is not None}
    for cid, (win, ban_) in bans.items():
        if cid not in picked:
            rows.append([cid, None, 0, 0, win, ban_])
    classes = {int(key): (tags + [None, None])[:2] for _, key, tags in CATALOG}
    out, seen = [], set()
    for r in rows:
        out.append(tuple(r + (classes.get(r[0]) or [None, None])))
        seen.add(r[0])
    for cid, (c1, c2) in classes.items():
        if cid not in seen:
            out.append((cid, None, None, None, None, None, c1, c2))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None)
@given(st.lists(match, min_size=0, max_size=6), st.integers(min_value=0, max_value=2))
def test_champion_table_matches_rules(spark, matches, repeats):
    lines = [("matches/x.jsonl", i + 1, json.dumps({"gameId": i + 1, **m})) for i, m in enumerate(matches)]
    lines += lines[:repeats]
    folder = write_folder(spark, {
        "match_lines": (lines or [("matches/x.jsonl", 1, "")], LINES_DDL),
        "champion_catalog": ([("1", T0, champion_catalog_body(CATALOG))], CATALOG_DDL),
        "item_catalog": ([("1", T0, item_catalog_body({1: "One"}))], CATALOG_DDL),
    })
    got = sorted((tuple(r) for r in jobs.champion_stats(spark, folder).collect()), key=repr)
    assert got == expected_table(matches)
