"""The fewest misread counts of a scanned form whose correction makes the form agree with itself.

A form agrees if its valid ballots equal both what its other ballot counts
leave and the sum of its scores. A count may be replaced by the number written
in words beside it, and a score above the valid ballots also by the start or
end of its digits. Few check items matter, so their combinations are tried; for
each number of valid ballots that they allow, the scores are summed one by one,
keeping for every sum only how few changes reach it and in how many ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark import labels

#: Check items in the ballot arithmetic: received, used, valid, invalid, blank and left over.
RECEIVED, USED, VALID, INVALID, BLANK, LEFT = 3, 4, 5, 6, 7, 8
_CHANGES = "array<struct<section:string,item_no:int,digit:bigint,repaired:bigint>>"
_CHANGE = pa.struct([("section", pa.string()), ("item_no", pa.int32()), ("digit", pa.int64()), ("repaired", pa.int64())])
_REPAIRS = pa.schema([("form_id", pa.string()), ("verdict", pa.string()), ("n_changes", pa.int32()), ("certain", pa.bool_()), ("changes", pa.list_(_CHANGE))])
#: Forms repaired in one go.
FORMS = 200


def _score_values(digit: int | None, word_value: int | None, valid: int) -> set[int]:
    """Other values that a score may have been."""
    values = {word_value} - {None}
    if digit is not None and digit > valid:
        text = str(digit)
        values |= {int(part) for k in range(1, len(text)) for part in (text[:k], text[k:])}
    return values - {digit}


def _score_changes(scores: list[tuple], valid: int) -> tuple[int, int, tuple | None] | None:
    """(fewest changes, number of ways, one way as a linked list) to make the scores add up to `valid`."""
    choices = [(item, digit, _score_values(digit, word, valid)) for item, digit, word in scores]
    fixed = sum(digit or 0 for _, digit, values in choices if not values)
    open_ = [c for c in choices if c[2]]
    # What is still to come can lower a sum only if a value is negative.
    rising = all(v >= 0 for _, digit, values in open_ for v in (digit or 0, *values))
    sums = {fixed: (0, 1, None)}
    for item, digit, values in open_:
        after: dict[int, tuple[int, int, tuple | None]] = {}
        for total, (changes, ways, way) in sums.items():
            for value, more in ((digit or 0, None), *((v, (item, digit, v)) for v in values)):
                new = total + value
                if rising and new > valid:
                    continue
                cost, known = changes + (more is not None), after.get(new)
                if known is None or cost < known[0]:
                    after[new] = (cost, ways, way if more is None else (more, way))
                elif cost == known[0]:
                    after[new] = (cost, known[1] + ways, known[2])
        sums = after
    return sums.get(valid)


def fewest_changes(entries: list[tuple]) -> tuple[int | None, bool | None, list[tuple]]:
    """(number, whether it is the only one, changes) of the smallest repair of (section, item_no, digit, word_value) entries."""
    check = {item: (digit, word) for section, item, digit, word in entries if section == labels.CHECK}
    scores = [tuple(e[1:]) for e in entries if e[0] == labels.SCORES]
    options = []
    for item in (RECEIVED, USED, VALID, INVALID, BLANK, LEFT):
        digit, word = check.get(item, (None, None))
        options.append([(digit, None)] + ([(word, (labels.CHECK, item, digit, word))] if word is not None and word != digit else []))
    best, ways, found, known = None, 0, [], {}
    for received, used, valid, invalid, blank, left in product(*options):
        u, i, b, v = (value or 0 for value, _ in (used, invalid, blank, valid))
        if received[0] is None or left[0] is None or u - i - b != v or u + left[0] != received[0]:
            continue
        if v not in known:
            known[v] = _score_changes(scores, v)
        if known[v] is None:
            continue
        own = [change for _, change in (received, used, valid, invalid, blank, left) if change]
        cost = len(own) + known[v][0]
        if best is None or cost < best:
            way, best, ways, found = known[v][2], cost, 0, own
            while way:
                found, way = found + [(labels.SCORES, *way[0])], way[1]
        if cost == best:
            ways += known[v][1]
    return best, None if best is None else ways == 1, found


def repair_form_counts(checked: DataFrame, verdicts: DataFrame) -> DataFrame:
    """For each form whose verdict is not OK: verdict, n_changes, certain and one smallest repair as `changes`.

    `certain` says that no other repair changes as few counts. Without any
    repair n_changes and certain are null and changes is empty.
    """
    doubtful = verdicts.where(F.col("verdict") != "OK").select("form_id", "verdict")
    # A form has as many entries as its template.
    forms = (
        checked.join(doubtful, "form_id")
        .groupBy("form_id", "verdict")
        .agg(F.sort_array(F.collect_list(F.struct("section", "item_no", "digit", "word_value"))).alias("entries"))
    )

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A form's entries take far more memory as Python objects, so few forms are unpacked at a time.
            for start in range(0, batch.num_rows, FORMS):
                rows = []
                for form in batch.slice(start, FORMS).to_pylist():
                    entries = [(e["section"], e["item_no"], e["digit"], e["word_value"]) for e in form.pop("entries")]
                    n_changes, certain, changes = fewest_changes(entries)
                    names = ("section", "item_no", "digit", "repaired")
                    rows.append({**form, "n_changes": n_changes, "certain": certain, "changes": [dict(zip(names, c)) for c in changes]})
                yield pa.RecordBatch.from_pylist(rows, schema=_REPAIRS)

    return forms.mapInArrow(repair, f"form_id string, verdict string, n_changes int, certain boolean, changes {_CHANGES}")
