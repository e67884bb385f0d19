"""License notices against a plain search for their words."""

import random
import re

import pytest

from countvault.llm.license_scan import NOTICES, PHRASES, find_notices
from countvault.llm.queries import document_licenses


def words(text):
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def phrase_places(text):
    held = words(text)
    return [(i, label) for label, phrase in PHRASES for i in range(len(held)) if held[i:i + len(phrase.split())] == phrase.split()]


def check(row, text):
    places = phrase_places(text)
    labels = sorted({label for _, label in places})
    assert (row.n_words, row.n_base, row.base_labels) == (len(words(text)), len(places), ",".join(labels))
    assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
    assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")


def test_names_in_all_documents(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = document_licenses(spark, odd_dir).collect()
    assert len(found) == len(texts) and any(r.n_base for r in found)
    for r in found:
        check(r, texts[r.doc_id])


def labels_of(spark, make_docs, texts, **options):
    found = find_notices(make_docs(texts), PHRASES + NOTICES, **options).collect()
    return [[(f.label, f.first_word, f.last_word) for f in r.found] for r in sorted(found, key=lambda r: r.doc_id or -1)]


def test_places_that_touch_or_repeat(spark, make_docs):
    texts = ["MIT License mit-license, the GNU General Public License", None, "", "license", "mit", "cc", "x " * 120_000 + "CC BY 4", "GNU General Public", "mit license " * 3000]
    found = labels_of(spark, make_docs, texts)
    assert found[0] == [("mit", 0, 1), ("mit", 2, 3), ("gpl", 5, 8)]
    assert found[1:6] == [[]] * 5 and found[6] == [("cc-by", 120_000, 120_001)] and found[7] == []
    assert found[8] == [("mit", 2 * i, 2 * i + 1) for i in range(3000)]


@pytest.mark.parametrize("label, wording", NOTICES)
def test_notices_with_changed_words(spark, make_docs, label, wording):
    rng, notice = random.Random(wording), wording.split()
    around = ["a b c d e f g h i j k l m n o p".split() for _ in range(2)]
    texts = [" ".join(around[0] + notice + around[1] + notice)]
    if len(words(wording)) > 12:
        changed = list(notice)
        changed[len(changed) // 2] = "otherwise"
        changed.insert(len(changed) // 3, "kindly")
        texts += [" ".join(around[0] + changed + around[1]), " ".join(rng.sample(notice, len(notice)))]
    found = [[f for f in places if f[0] == label and f[2] - f[1] + 1 > len(words(wording)) * 0.8] for places in labels_of(spark, make_docs, texts)]
    assert [f[1] for f in found[0]] == [16, 32 + len(words(wording))]
    if len(texts) > 1:
        assert len(found[1]) == 1 and found[1][0][1] == 16 and found[2] == []


def test_no_rows_no_keys_and_repeated_rows(spark, make_docs):
    assert find_notices(make_docs([]), PHRASES).count() == 0
    rows = find_notices(make_docs([(None, "mit license"), (None, "mit license"), (1, "mit license"), (1, "apache license"), (1, None)]), PHRASES, broadcast_rows=0).collect()
    assert sorted((r.doc_id or 0, [f.label for f in r.found]) for r in rows) == [(0, ["mit"]), (0, ["mit"]), (1, []), (1, ["apache"]), (1, ["mit"])]
