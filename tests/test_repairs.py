"""Smallest repairs of forms against trying every set of changes."""

from __future__ import annotations

import random
from itertools import product

from tallyspark import labels
from tallyspark.operators import validate
from tallyspark.operators.repairs import fewest_changes, repair_form_counts

CHECK, SCORES = labels.CHECK, labels.SCORES


def _agrees(values):
    n = {k: values.get((CHECK, k)) for k in range(1, 9)}
    z = {k: v or 0 for k, v in n.items()}
    total = sum(v or 0 for (section, _), v in values.items() if section == SCORES)
    return None not in (n[3], n[8]) and z[4] - z[6] - z[7] == z[5] == total and z[4] + z[8] == z[3]


def _every_repair(entries):
    """(fewest changes, number of such repairs) by trying all values of all entries."""
    options = []
    for section, _, digit, word in entries:
        own = {digit, word} - ({None} if digit is not None else set()) | {digit}
        if section == SCORES and digit is not None:
            text = str(digit)
            own |= {int(t) for k in range(1, len(text)) for t in (text[:k], text[k:])}
        options.append(own)
    sizes = []
    for values in product(*options):
        valid = next(v or 0 for e, v in zip(entries, values) if e[:2] == (CHECK, 5))
        # Parts of a score's digits count only if the score is above the valid ballots.
        if any(v not in (e[2], e[3]) and e[2] <= valid for e, v in zip(entries, values)):
            continue
        if _agrees({e[:2]: v for e, v in zip(entries, values)}):
            sizes.append(sum(v != e[2] for e, v in zip(entries, values)))
    return (min(sizes), sizes.count(min(sizes))) if sizes else (None, 0)


def _form(rng):
    scores = [rng.choice([0, 1, 3, 7, 12, 20]) for _ in range(4)]
    valid, invalid, blank, left = sum(scores), rng.randrange(3), rng.randrange(3), rng.randrange(5)
    used = valid + invalid + blank
    true = [(CHECK, k, v) for k, v in zip(range(1, 9), (90, used, used + left, used, valid, invalid, blank, left))]
    true += [(SCORES, k, v) for k, v in enumerate(scores, 1)]
    misread = lambda v: rng.choice([v * 10 + 1, int(f"4{v}"), v + 1, None])
    entries = []
    for section, item, v in true:
        digit = misread(v) if rng.random() < 0.2 else v
        word = v if rng.random() < 0.7 else rng.choice([None, v + 1, v])
        entries.append((section, item, digit, None if section == CHECK and item < 3 else word))
    return entries


def test_smallest_repairs_equal_all_sets():
    rng = random.Random(6)
    found = 0
    for _ in range(250):
        entries = _form(rng)
        n, certain, changes = fewest_changes(entries)
        want, ways = _every_repair(entries)
        assert n == want and certain == (None if want is None else ways == 1)
        if n is not None:
            found += n > 0
            values = {e[:2]: e[2] for e in entries} | {c[:2]: c[3] for c in changes}
            assert len(changes) == n and _agrees(values)
    assert found > 50


def test_repairs_by_form(spark):
    good = [(CHECK, 3, 12, None), (CHECK, 4, 10, None), (CHECK, 5, 10, None), (CHECK, 8, 2, None), (SCORES, 1, 4, 4)]
    forms = {f"a_{labels.PARTY_LIST}": good + [(SCORES, 2, 61, None)], f"b_{labels.CONSTITUENCY}": good + [(SCORES, 2, 9, None)], f"c_{labels.PARTY_LIST}": good + [(SCORES, 2, 6, 6)]}
    rows = [(form, *e) for form, entries in forms.items() for e in entries]
    checked = spark.createDataFrame(rows, "form_id string, section string, item_no int, digit long, word_value long")
    got = {r.form_id[0]: r for r in repair_form_counts(checked, validate.form_verdicts(checked)[2]).collect()}
    assert set(got) == {"a", "b"}
    assert (got["a"].verdict, got["a"].n_changes, got["a"].certain, [tuple(c) for c in got["a"].changes]) == ("case2", 1, True, [(SCORES, 2, 61, 6)])
    assert (got["b"].n_changes, got["b"].certain, got["b"].changes) == (None, None, [])
