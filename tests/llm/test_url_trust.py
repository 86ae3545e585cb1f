"""Spread of trust against a dense solution, on link graphs made up for the test."""

import random

import numpy as np

from reelhouse.llm.url_trust import DAMPING, Rule, judge_urls

RULES = [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]


def verdicts(spark, links):
    rows = [(i, f"http://{host}/", "".join(f'<a href="http://{to}/">x</a>' for to in out), "z") for i, (host, out) in enumerate(links.items())]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string, trust string"), RULES)
    return {r.host: r.verdict for r in found.collect()}


def dense(links):
    hosts = sorted(links)
    at = {h: i for i, h in enumerate(hosts)}
    weight = np.zeros((len(hosts), len(hosts)))
    for host, out in links.items():
        for to in out:
            weight[at[host], at[to]] += (to != host) / max(1, sum(t != host for t in out))
    solve = lambda matrix, seed: np.linalg.solve(np.eye(len(hosts)) - DAMPING * matrix, (1 - DAMPING) * np.array([h.endswith(seed) for h in hosts], float))
    return dict(zip(hosts, solve(weight, "bad.test") - solve(weight.T, "good.test"), strict=True))


def test_long_chains_and_shared_suffixes(spark):
    chain = {f"h{i}.org": [f"h{i + 1}.org"] for i in range(29)} | {"h29.org": ["bad.test"], "bad.test": []}
    apart = {"spam.co.uk": ["bad.test"], "innocent.co.uk": [], "alone.org": []}
    got = verdicts(spark, chain | apart)
    assert {h for h, v in got.items() if v == "allow"} == {"innocent.co.uk", "alone.org"}


def test_random_graphs_equal_the_dense_solution(spark):
    rng = random.Random(9)
    hosts = [f"h{i}.org" for i in range(40)] + ["good.test", "bad.test"]
    links = {h: rng.choices(hosts, k=rng.randint(0, 4)) for h in hosts}
    lead = dense(links)
    got = verdicts(spark, links)
    clear = [h for h in hosts if h.endswith(".org") and (abs(lead[h]) > 1e-8 or lead[h] == 0)]
    assert len(clear) > 30 and {"allow", "block"} == {got[h] for h in clear}
    assert {h: got[h] for h in clear} == {h: "block" if lead[h] > 0 else "allow" for h in clear}
