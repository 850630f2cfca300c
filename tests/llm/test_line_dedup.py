import random
from collections import defaultdict

import pytest
from corpora import documents, sentence, vocabulary

from adrank.llm import line_dedup
from adrank.llm.line_dedup import remove_shared_lines


def brute_force(rows, min_sites):
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n") if site is not None else []:
            sites[line.strip()].add(site)
    shared = {line for line, on in sites.items() if line and len(on) >= min_sites}
    out = []
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text is not None else []
        kept = [line for line in lines if line.strip() not in shared]
        out.append(str((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept) if text is not None else None)))
    return sorted(out)


@pytest.mark.parametrize("margin", [0.2, 100.0])
def test_equals_brute_force(spark, monkeypatch, margin):
    monkeypatch.setattr(line_dedup, "MARGIN", margin)
    rng = random.Random(6)
    words = vocabulary(rng, 500)
    common = [sentence(rng, words, rng.randint(1, 6)) for _ in range(60)]
    reach = {line: rng.randint(1, 40) for line in common}
    rows = []
    for i in range(400):
        site = rng.randrange(40)
        lines = [rng.choice(["", " "]) + line for line in common if site < reach[line] and rng.random() < 0.3]
        lines += [sentence(rng, words, 9) for _ in range(rng.randint(0, 4))] + rng.choice([[], [""], ["  "]])
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), f"s{site}"))
    rows += [(900, None, "s1"), (901, "", "s2"), (None, common[0], None), (902, common[1] + "\n" + "long " * 200_000, None), rows[0], rows[0]]
    rows += [(5, common[2] + "\nown", "s3")]
    got = sorted(str(tuple(r)) for r in remove_shared_lines(documents(spark, rows), min_sites=12).collect())
    assert got == brute_force(rows, 12)


def test_empty_table(spark):
    assert remove_shared_lines(documents(spark, [(1, "a")]).limit(0)).collect() == []
