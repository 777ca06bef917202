"""Licences, personal data and benchmark passages against plain brute-force versions."""

import hashlib
import random
import re
import time
from collections import Counter

import pytest

from ragloom.llm import contamination, licenses, personal_data
from tests.llm.rows import by_id, documents, store

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MIT_TEXT = licenses.NOTICES["MIT"][0].replace("[[copyright [[c]] {{1-12}}]]", "").replace("[[including the next paragraph]]", "")


def words(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def test_license_words_and_phrases_match_brute_force(spark, tmp_path):
    texts = [None, "", "…", "MIT license, mit-license; mit licenses", "Licensed under CC BY-NC 4.0. Café x",
             "GNU General\nPublic License " * 3, "Apache 2 License", MIT_TEXT.upper(), "word " * 30_000 + "the MIT License",
             "Licensed under the Apache License, Version 2.0"]
    root = store(spark, tmp_path / "t", documents=documents(spark, [(i, t, None, None) for i, t in enumerate(texts)] + [(0, None, "en", "a")]))
    rows = licenses.document_licenses(spark, root).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        own, places, labels = words(texts[row["doc_id"]]), [], set()
        for label, [phrase] in licenses.PHRASES.items():
            n = len(phrase.split())
            for k in range(len(own) - n + 1):
                if own[k:k + n] == phrase.split():
                    places.append(k)
                    labels.add(label)
        assert (row["n_words"], row["n_base"]) == (len(own), len(places))
        assert (row["first_word"], row["last_word"]) == (min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted(labels)) and 0 <= row["score"] <= 1
    found = {r["doc_id"]: r["labels"] for r in rows}
    assert found[4] == "CC-BY-NC-4.0,cc-by" and found[7] == "MIT" and found[9] == "Apache-2.0,apache" and found[6] == ""


GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License
as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."""
BSD = " ".join((licenses.BSD_CONDITIONS, licenses.BSD_DISCLAIMER)).replace("{{1-8}}", "the copyright holders and contributors")


@pytest.mark.parametrize("text,labels", [
    (GPL_NOTICE, {"GPL-3.0"}),
    (GPL_NOTICE.replace("version 3", "version 2"), {"GPL-2.0"}),
    (GPL_NOTICE.replace("GNU General", "GNU Affero General"), {"AGPL-3.0"}),
    (GPL_NOTICE.replace("GNU General", "GNU Lesser General").replace("version 3", "version 2.1"), {"LGPL-2.1"}),
    (GPL_NOTICE.replace("as published by the Free Software Foundation,", "as changed by us,"), set()),
    (MIT_TEXT, {"MIT"}),
    (MIT_TEXT.replace(licenses.MIT_DISCLAIMER, "the software shall be used for good not evil " + licenses.MIT_DISCLAIMER), set()),
    (BSD, {"BSD-2-Clause"}),
    (BSD.replace("this software is provided", """3. Neither the name of Example Ltd nor the names of its contributors may be used to endorse or promote
     products derived from this software without specific prior written permission. This software is provided"""), {"BSD-3-Clause"}),
    (BSD.replace("binary forms", "binary forms for peaceful ends"), set()),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file", {"Apache-2.0"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
])
def test_standard_notices_are_found_and_altered_ones_refused(text, labels):
    own = [word.encode() for word in words(text)]
    found = {name for name, templates in licenses.NOTICES.items() for markup in templates
             if any(licenses.WordAutomaton(markup).longest_match(own, first) for first in range(len(own)))}
    assert found == labels


def test_template_marks():
    template = licenses.WordAutomaton("by [[the [[very]] honourable]] {{1-2}} only")
    for text, end in [("by x only", 3), ("by x y only", 4), ("by x y z only", None), ("by the honourable x only", 5),
                      ("by the very honourable x only z", 6), ("by only", None), ("by only only", 3), ("by the x only", 4)]:
        assert template.longest_match([w.encode() for w in text.split()], 0) == end, text
    with pytest.raises(ValueError):
        licenses.WordAutomaton("[[all optional]]")


def pattern_spans(text):
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    found = [(m.start(), m.end(), kind) for kind, (pattern, valid) in checks.items() for m in re.finditer(pattern, text) if valid(m)]
    return sorted(found, key=lambda s: (s[0], personal_data.KINDS.index(s[2])))


def test_personal_data_matches_patterns_on_random_texts():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choice("1234567890...@@a+- (é") for _ in range(draw.randint(0, 40)))
        assert [s for s in personal_data.find_spans(text) if s[2] in personal_data.PATTERN_KINDS] == pattern_spans(text), text


def test_personal_data_of_documents(spark, tmp_path):
    # Addresses, numbers and credentials below are made up for this test.
    texts = [None, "", "plain words, 12 apples", "é a.b@mail.example.com or 192.0.2.7 x", "x " * 60_000 + "+1 (555) 010-9999",
             "card 4111 1111 1111 1111", 'token = "0a1b2c3d4e5f60718293" ssn: 078-05-1120', "iban GB82 WEST 1234 5698 7654 32.",
             "http://ann:pass1word@host/x"]
    root = store(spark, tmp_path / "t", documents=documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    rows = by_id(personal_data.document_personal_data(spark, root))
    for i, text in enumerate(texts):
        spans = pattern_spans(text or "")
        listed = ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)
        assert rows[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [rows[i][f"n_{k}"] for k in personal_data.PATTERN_KINDS] == [sum(s[2] == k for s in spans) for k in personal_data.PATTERN_KINDS]
    assert rows[6]["spans"] == "secret:9:29,ssn:36:47" and rows[7]["spans"].startswith("iban:5:32") and "login:7:20" in rows[8]["spans"]
    assert rows[2]["spans"] == "" and rows[3]["spans"] == "email:2:22,ip:26:35"
    assert personal_data.masked(texts[3]) == "é <EMAIL> or <IP> x" and personal_data.masked(texts[2]) == texts[2]


def test_announced_numbers_in_common_forms():
    # The numbers below are made up for this test or are the usual examples.
    for text, expected in [
            ("IBAN: DE89 3704 0044 0532 0130 00 BIC COBADEFF", "IBAN: <IBAN> BIC COBADEFF"),
            ("Iban no. DE89370400440532013000.", "Iban no. <IBAN>."),
            ("iban DE88 3704 0044 0532 0130 00 BIC", "iban DE88 3704 0044 0532 0130 00 BIC"),
            ("Social Security 123-45-6789", "Social Security <SSN>"),
            ("social security number: 123-45-6789", "social security number: <SSN>"),
            ("SOCIAL Security No. 123-45-6789", "SOCIAL Security No. <SSN>"),
            ("AccounT Number 12345678", "AccounT Number <ACCOUNT>")]:
        assert personal_data.masked(text) == expected


def shingles(text):
    own = words(text)
    found = {}
    for k in range(len(own) - 4):
        found[tuple(own[k:k + 5])] = found.get(tuple(own[k:k + 5]), 0) + 1
    return found


def most_alike(item, own):
    """The highest similarity of an item's shingles to those of any stretch of a text's words."""
    best, listed = 0, [tuple(own[k:k + 5]) for k in range(len(own) - 4)]
    for start in range(len(listed)):
        left, common = dict(item), 0
        for size, shingle in enumerate(listed[start:start + 2 * sum(item.values())], 1):
            if left.get(shingle, 0) > 0:
                left[shingle] -= 1
                common += 1
            best = max(best, common / (sum(item.values()) + size - common)) if common else best
    return best


def test_benchmark_items_match_brute_force(spark, tmp_path):
    draw = random.Random(5)
    make = lambda n: [draw.choice(["the", "of", *map(str, range(400))]) for _ in range(n)]
    items = {k: make(n) for k, n in enumerate([3, 5, 6, 9, 15, 20, 33, 48, 49, 60, 100, 150, 300])}
    texts = [None, "", "the of the of"]
    for own in items.values():
        for changes in (0, 1, 1, 2, 4):
            passage = list(own)
            for _ in range(changes):
                passage[draw.choice([0, len(own) - 1, draw.randrange(len(own))])] = "changed"
            texts.append(" ".join([*make(draw.randint(0, 80)), *passage, *make(draw.randint(0, 80))]).capitalize())
        for added in (1, 4):
            at = draw.randrange(len(own))
            texts.append(" ".join([*make(20), *own[:at], *make(added), *own[at:], *make(20)]))
            texts.append(" ".join([*make(20), *own[:at], *own[at + added:], *make(20)]))
    benchmark = spark.createDataFrame([*((k, " ".join(v)) for k, v in items.items()), (None, "a b c d e f"), (99, None), (98, "")],
                                      "item_id bigint, text string")
    root = store(spark, tmp_path / "t", benchmark=benchmark, documents=documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]))
    found = {(r["doc_id"], r["item_id"]) for r in contamination.leaked_benchmark_items(spark, root).collect()}
    expected = set()
    for i, text in enumerate(texts):
        own = words(text)
        for k, item in items.items():
            counts = shingles(" ".join(item))
            if counts and set(counts) & set(shingles(text)) and most_alike(counts, own) >= 0.8:
                expected.add((i, k))
    assert found == expected and len(expected) > 20


def test_benchmark_item_with_added_words():
    item = [f"w{k}" for k in range(59)]
    text = " ".join(["before"] * 9 + item[:30] + ["four", "words", "more", "here"] + item[30:] + ["after"] * 9)
    [[found]] = contamination.find_items(contamination.build_index([(1, " ".join(item))]), [text.encode()], 0.8)
    assert found == {"item_id": 1, "similarity": 51 / 63, "first_word": 9}


def test_searches_of_empty_tables(spark, tmp_path):
    empty = store(spark, tmp_path / "t", documents=documents(spark, []), benchmark=spark.createDataFrame([], "item_id bigint, text string"))
    for job in (licenses.document_licenses, personal_data.document_personal_data, contamination.leaked_benchmark_items):
        assert job(spark, empty).count() == 0
    some = documents(spark, [(1, "a b c d e f g", None, None)])
    column = contamination.benchmark_items_in(spark, some["text"], spark.createDataFrame([], "item_id bigint, text string"))
    assert some.select(column.alias("x")).first()["x"] == []


def test_repeated_cues_take_time_in_proportion_to_the_text():
    started = time.monotonic()
    for text in ("token=" * 400_000, "password: " * 200_000, "a@" * 500_000, "+1 (" * 300_000, "://a:" * 300_000, "1.999." * 100_000, "IBAN DE" * 200_000):
        assert personal_data.find_spans(text) == []
    assert time.monotonic() - started < 60
    assert personal_data.find_spans("token=" * 9 + "x1") == [(6, 56, "secret")]


def test_long_benchmark_items_are_found_in_time():
    words = [f"w{k}" for k in range(10_000)]
    changed = ["new" if k % 1200 == 600 else w for k, w in enumerate(words)]
    index = contamination.build_index([(1, " ".join(words))])
    started = time.monotonic()
    (found,), = contamination.find_items(index, [" ".join(["x"] * 50 + changed + ["y"] * 50).encode()], 0.8)
    assert (found["item_id"], found["first_word"]) == (1, 50) and 0.98 < found["similarity"] < 1
    assert time.monotonic() - started < 20


def test_best_stretch_matches_every_stretch():
    draw = random.Random(8)
    for _ in range(150):
        item = [draw.choice("abcdefgh") for _ in range(draw.randint(8, 24))]
        text = [draw.choice("abcdefgh") for _ in range(6)] + [w if draw.random() > 0.04 else "x" for w in item] + item[-draw.randint(1, 6):]
        counts = contamination.shingle_counts([w.encode() for w in item])
        shingles = list(zip(*([w.encode() for w in text[k:]] for k in range(5))))
        every = [(common / (counts.total() + end - start - common), -start) for start in range(len(shingles)) for end in range(start + 1, len(shingles) + 1)
                 for common in [(counts & Counter(shingles[start:end])).total()]]
        found = contamination.best_stretch(counts, [w.encode() for w in text], 6, 0.5)
        assert found == max(every) or max(every)[0] < 0.5
