import math
import random
from collections import Counter, defaultdict

import pytest

from shopflow.llm.language_id import document_languages, page_languages


def made_up_text(letters, words, seed):
    """Words of an invented language: syllables of its own letters."""
    rng = random.Random(seed)
    syllables = [a + b for a in letters[:5] for b in letters[5:]]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


SCHEMA = "doc_id long, text string, lang string, source string"
COMMON, RARE, UNKNOWN = "tnrsdaeio", "kvzhmuyäö", "bgpfwlcqx"


def test_rare_languages_are_known_and_others_rejected(spark):
    rows = [(i, made_up_text(COMMON, 60, i), "aa", "s") for i in range(1000)]
    rows += [(i, made_up_text(RARE, 3000, i), "bb", "s") for i in range(1000, 1004)]
    rows += [(1004, made_up_text(RARE, 300, 1004), None, "s"), (1005, made_up_text(UNKNOWN, 300, 1005), None, "s"),
             (1006, made_up_text(UNKNOWN, 300, 1006), "aa", "s"), (1007, "12 34", "aa", "s"), (1008, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in document_languages(documents).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == "aa" and found[i].accepted for i in range(1000))
    assert all(found[i].language == found[i].text_language == "bb" and found[i].accepted for i in range(1000, 1005))
    assert all(found[i].language is None and not found[i].accepted for i in (1005, 1006))
    assert not found[1007].accepted and not found[1008].accepted


def test_many_evenly_spread_languages(spark):
    letters = [chr(0x61 + i) for i in range(26)]
    kinds = {f"{a}{b}": random.Random(a + b).sample(letters, 9) for a in "abcdefghijklmno" for b in "abcdefghijklmno"}
    rows = [(f"http://h.example/{code}", f"<html lang='{code}'>{made_up_text(own, 5000, code)}</html>")
            for code, own in kinds.items()]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    found = {r.page_id: r for r in page_languages(pages).collect()}
    assert [found[i].language for i in range(len(rows))] == list(kinds)
    assert all(r.accepted for r in found.values())


def test_declared_language_of_real_size(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.accepted and r.language == r.lang for r in found) >= 0.99 * len(found) > 0


@pytest.mark.parametrize("words", [10, 1000, 2000, 4000])
def test_languages_with_little_text(spark, words):
    rows = [(i, made_up_text(COMMON, 300, i), "aa", "s") for i in range(200)]
    rows += [(200, made_up_text(RARE, words, 200), "bb-XX", "s"), (201, made_up_text(RARE, words, 201), "bb", "s")]
    # Made-up mistakes: texts of the common language that declare a code of their own, or none that exists.
    rows += [(202, made_up_text(COMMON, 300, 202), "zz", "s"), (203, made_up_text(COMMON, 300, 203), "common", "s")]
    found = {r.doc_id: (r.language, r.accepted) for r in document_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: ("bb" if i in (200, 201) else "aa", True) for i in range(204)}


def test_no_rows_and_no_codes(spark):
    assert document_languages(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "some text", None, None), (1, "some text", "english", "s"), (2, None, "en", "s")]
    found = document_languages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.language, r.accepted) for r in found) == [(1, None, False), (1, None, False), (2, None, False)]


def trigrams(text):
    """Slot counts of a text's letter trigrams; anything but letters is a gap, and two gaps in a row end a trigram."""
    letters = [0, 0, *(b - 0x80 + 27 if b >= 0x80 else b - 0x60 if 0x61 <= b <= 0x7A else 0
                       for b in (text or "").encode().lower()), 0, 0]
    return Counter(((a * 155 + b) * 155 + c) * 2654435761 % 2**32 >> 18
                   for a, b, c in zip(letters, letters[1:], letters[2:]) if b or a and c)


def posteriors(rows):
    """The most probable language of each row and its probability, by the formula alone."""
    texts = [trigrams(text) for _, text, _, _ in rows]
    counts = defaultdict(Counter)
    for found, (_, _, code, _) in zip(texts, rows):
        if code and found:
            counts[code].update(found)
    known, slots = sorted(counts), range(2**14)
    total = {c: sum(counts[c].values()) for c in known}
    at_large = [sum(total[c] / (total[c] + 20_000) * ((counts[c][s] + 0.5) / (total[c] + 2**13)) ** 0.25 for c in known)
                for s in slots]
    whole = sum(at_large)
    at_large = [x / whole for x in at_large]
    share = {c: [(counts[c][s] + 20_000 * at_large[s]) / (total[c] + 20_000) for s in slots] for c in known} | {None: at_large}
    choices = [*known, None]
    logs = [{c: sum(n * math.log(share[c][s]) for s, n in found.items()) for c in choices} for found in texts]
    shown = [max(choices, key=log.get) if found else "-" for log, found in zip(logs, texts)]

    def smoothed(seen, prior, weight):
        return {c: (seen[c] + weight * prior[c]) / (sum(seen.values()) + weight) for c in choices}

    seen = Counter(x for x in shown if x != "-")
    corpus = {c: (seen[c] + 1) / (sum(seen.values()) + len(choices)) for c in choices}
    suffixes = [host.rpartition(".")[2] if "." in host else None for _, _, _, host in rows]
    by_suffix, by_host, claims = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for language, suffix, (_, _, code, host) in zip(shown, suffixes, rows):
        if language != "-":
            by_suffix[suffix][language] += 1
            by_host[host][language] += 1
            if code:
                claims[language][code] += 1
    result = []
    for log, suffix, (_, _, code, host) in zip(logs, suffixes, rows):
        prior = smoothed(by_host[host], smoothed(by_suffix[suffix], corpus, 50), 20) if host in by_host else corpus
        score = {c: 0.3 * log[c] + math.log(prior[c]) for c in choices}
        if code:
            for c in choices:
                score[c] += math.log((claims[c][code] + 1 + 4 * (c == code)) / (sum(claims[c].values()) + len(choices) + 4))
        best = max(choices, key=score.get)
        result.append((best, 1 / sum(math.exp(x - score[best]) for x in score.values())))
    return result


def test_posteriors_follow_the_formula(spark):
    chance = random.Random(5)
    rows = []
    for i in range(150):
        code, letters = chance.choice([("aa", COMMON), ("bb", COMMON[:7] + "uy"), ("cc", RARE)])
        declared = chance.choice([code, code, code, "aa", None])
        rows.append((i, made_up_text(letters, chance.choice([1, 2, 5, 200]), i), declared,
                     chance.choice(["x.aa", "y.aa", f"{code}.bb", "plain"])))
    rows += [(150, "", "aa", "x.aa"), (151, None, None, "only.here"), (152, "12 3", "bb", "plain")]
    found = {r.doc_id: (r.language, r.confidence) for r in document_languages(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (language, confidence) in enumerate(posteriors(rows)):
        assert found[i][0] == language and math.isclose(found[i][1], confidence, rel_tol=1e-6), i
    assert len({round(c, 2) for _, c in found.values()}) > 10
