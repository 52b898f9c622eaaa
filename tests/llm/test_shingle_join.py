import random

import numpy as np

from quarry.llm.shingle_join import CELLS, difference_prefix, pairs_with_same_lead, similar_documents

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def shingles(text):
    words = (text or "").translate(ASCII_LOWER).split()
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def brute_force(rows, percent):
    sets = [shingles(t) for _, t in rows]
    low = [i for i, _ in rows]
    links = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and sets[b] and rows[a][0] is not None
             and rows[b][0] is not None and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return sorted((str(i), len(s), str(c)) for (i, _), s, c in zip(rows, sets, low))


def test_groups_equal_brute_force(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    bases = [[rng.choice(vocabulary) for _ in range(rng.choice([4, 30, 80, 200]))] for _ in range(12)]
    rows = []
    for i in range(400):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words).replace("w1", rng.choice(["w1", "W1"]))))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "one two"), (906, "one two one two one two"),
             (907, "été À"), (908, "été à"), (1, rows[1][1]), (2, rows[5][1]), (None, rows[3][1])]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    for percent in (90, 80):
        got = sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in similar_documents(df, percent).collect())
        assert got == brute_force(rows, percent)
    assert similar_documents(df.limit(0)).count() == 0


def test_similar_sets_share_the_prefixes_of_their_differences_from_a_lead():
    rng = np.random.default_rng(3)
    frequencies = rng.integers(1, 50, CELLS)
    for percent in (80, 90):
        lead, met = np.arange(100, dtype=np.uint64), 0
        sets = [np.unique(np.concatenate([rng.permutation(lead)[rng.integers(0, 26):], rng.integers(100, 112, rng.integers(0, 25))
                                          .astype(np.uint64)])) for _ in range(400)]
        sets += [np.setxor1d(s, rng.integers(0, 112, 3).astype(np.uint64)) for s in sets]

        def similar(x, y):
            both = len(np.intersect1d(x, y))
            return 100 * both >= percent * (len(x) + len(y) - both)

        apart = [np.setxor1d(s, lead) for s in sets]
        prefixes = [difference_prefix(d, len(s), len(lead), frequencies, percent) for s, d in zip(sets, apart)]
        linked = [similar(s, lead) for s in sets]
        for i, x in enumerate(sets):
            for j in range(len(sets)):
                if i != j and len(apart[i]) <= len(apart[j]) and not (linked[i] and linked[j]) and similar(x, sets[j]):
                    met += 1
                    assert np.isin(prefixes[i][0][:prefixes[i][2]], prefixes[j][0][:prefixes[j][1]]).any()
        assert met > 100


def test_edited_copies_of_a_lead_meet_only_if_they_can_be_similar(spark):
    rng = np.random.default_rng(8)
    lead = np.arange(150, dtype=np.uint64)
    # Shingles of the lead are the most frequent ones, those of an edit stand in one text.
    frequencies = np.ones(CELLS, np.int64)
    frequencies[:150] = rng.integers(500, 600, 150)

    def edited(places, new):
        gone = np.concatenate([np.arange(p, p + 5) for p in places]).astype(np.uint64)
        return np.union1d(np.setdiff1d(lead, gone), np.arange(new, new + len(gone), dtype=np.uint64))

    sets = [edited(rng.integers(0, 146, rng.integers(1, 6)), 1000 + 50 * i) for i in range(600)]
    sets[300:] = [edited(rng.permutation(29)[:5] * 5, 1000 + 50 * i) for i in range(300, 600)]
    sets += [np.setdiff1d(s, s[-2:]) for s in sets[300:340]]
    rows = []
    for i, s in enumerate(sets):
        apart, long, short = difference_prefix(np.setxor1d(s, lead), len(s), len(lead), frequencies, 80)
        both = len(np.intersect1d(s, lead))
        rows.append((i, -1, 100 * both >= 80 * (len(s) + 150 - both), len(s), long, short, apart.astype(np.int64).tolist()))
    led = spark.createDataFrame(rows, "key long, lead long, linked boolean, size int, long int, short int, apart array<long>")
    met = [tuple(sorted(r)) for r in pairs_with_same_lead(led, 80).collect()]
    similar = set()
    for i, x in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(x, sets[j], assume_unique=True))
            if not (rows[i][2] and rows[j][2]) and 100 * both >= 80 * (len(x) + len(sets[j]) - both):
                similar.add((j, i))
    assert len(similar) >= 40 and similar <= set(met)
    assert len(set(met)) < 2 * len(similar)
