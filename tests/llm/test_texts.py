"""License notices, web addresses, quality, benchmark passages, personal data, toxicity."""

import random
from collections import Counter

import pytest

from eventide.llm import (
    decontamination,
    fertility,
    license_scan,
    personal_data,
    toxicity,
    url_rules,
)
from tests.llm.conftest import ODD


def by_id(frame, key="doc_id"):
    return {r[key]: r for r in frame.collect()}


def test_licenses_word_for_word_and_changed(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([
        (1, "- MIT License, and the MIT-license again.", 0),
        (2, "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software "
            "and associated documentation files", 0),
        (3, "apac\u0068e licence; gnu general private license; c\u00e7 by \u212a", 0),
    ], "doc_id long, text string, label int")
    found = by_id(license_scan.scan_licenses(docs))
    assert tuple(found[1])[1:] == (7, 2, 0, 4, "mit", "mit", 1.0)
    assert found[2]["n_base"] == 0 and found[2]["labels"] == "mit" and 0.8 <= found[2]["score"] < 1
    assert tuple(found[3])[1:] == (9, 0, None, None, "", "", 0.0)
    odd = license_scan.scan_licenses(odd_docs).collect()
    assert len(odd) == len(ODD)
    assert {r["n_words"] for r in odd if r["doc_id"] in (1, 2)} == {0}
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_notices_may_be_as_long_as_a_license(spark):
    rng = random.Random(9)
    common = "the of this license any work software you may and in to a or by".split()
    text = [rng.choice(common) if rng.random() < 0.6 else f"term{rng.randrange(200)}" for _ in range(900)]
    notices = (license_scan.Notice("long", " ".join(text)), license_scan.Notice("short", "short notice of three"))
    changed = [w for i, w in enumerate(text) if i % 100]  # every hundredth word is missing
    changed[300:300] = ["some", "words", "more"]
    other = [rng.choice(text) for _ in range(2000)]
    docs = spark.createDataFrame([(1, "Intro: " + " ".join(text).upper()), (2, " ".join(changed)), (3, " ".join(other)),
                                  (4, " ".join(text[:400]))], "doc_id long, text string")
    found = {(r["doc_id"], r["label"]): r for r in license_scan.license_spans(docs, notices).collect()}
    assert set(found) == {(1, "long"), (2, "long")}
    assert found[1, "long"]["start"] == 1 and found[1, "long"]["exact"] and not found[2, "long"]["exact"]


def test_url_rules_like_a_search_through_all_rules(spark):
    rng = random.Random(2)
    rules = {"com/": "allow", "a.com/en/": "block", "b.a.com/en/": "allow", "net/x": "block", "c.net/": "allow"}
    rules |= {f"h{i}.org/{i % 5}": rng.choice(["allow", "block"]) for i in range(300)}
    urls = [f"http://{h}/{p}" for h in ("b.a.com", "a.com", "xa.com", "C.net", "d.c.net", "net")
            for p in ("en/1", "en", "x?/y", "", "de/#en/")]
    urls += [f"https://w.h{rng.randrange(400)}.org/{rng.randrange(9)}/z" for _ in range(500)]
    urls += [None, "", "no scheme", "http://", "http://com", "x://y://com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS keys")
    found = by_id(url_rules.judge_urls(pages, rules, default="other"), "page_id")
    for i, url in enumerate(urls):
        host, path = found[i]["host"], found[i]["path"]
        fits = [r for r in rules if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0]))
                and path.startswith(r[r.index("/"):])]
        best = max(fits, key=len, default=None)
        assert (found[i]["rule"], found[i]["verdict"]) == (best, rules.get(best, "other")), url
    assert (found[3]["host"], found[3]["path"]) == ("b.a.com", "/")
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, {}).collect()} == {"allow"}


def test_quality_of_garbage_and_odd_rows(spark, odd_docs, no_docs, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    rng = random.Random(4)
    clean = [" ".join(rng.choice("the of and water people house small river never under work green".split())
                      + rng.choice(["", "s", "ing"]) for _ in range(80)) for _ in range(40)]
    # made up: bytes of no meaning
    garbage = " ".join("".join(chr(rng.randrange(0x2500, 0x2600)) for _ in range(6)) for _ in range(80))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*clean, garbage])],
                                 "doc_id long, text string, lang string")
    found = by_id(fertility.judge_quality(docs, path))
    assert [i for i in found if not found[i]["kept"]] == [40] and not found[40]["base_failed"]
    odd = fertility.judge_quality(odd_docs, path).collect()
    assert len(odd) == len(ODD) and not any(r["kept"] for r in odd)
    assert fertility.judge_quality(no_docs, path).count() == 0


def test_quality_does_not_depend_on_copies(spark, vocabularies):
    rng = random.Random(5)
    short = "a of to in we he it is on as".split()
    long = ("government information development university international community education "
            "particularly organization environment").split()
    # from mostly short words to mostly long ones
    texts = [" ".join(rng.choice(long if rng.random() < i / 40 else short) for _ in range(80)) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts + texts[:1] * 200)],
                                 "doc_id long, text string, lang string")
    path = f"{vocabularies}/piece_bpe_32k.model"
    alone = by_id(fertility.judge_quality(docs.where("doc_id < 40"), path))
    copied = by_id(fertility.judge_quality(docs, path))
    assert sum(r["kept"] for r in alone.values()) > 30
    assert {i: copied[i] for i in alone} == alone


def test_text_rules():
    assert fertility.text_rules("a b c\n a b c\n\n \na b c\n#é|") == (10, 12, 2, 1, 9)
    assert fertility.repeated_words(b"x x x x".split()) == 4
    assert fertility.text_rules("") == (0, 0, 0, 0, 0)


def test_benchmark_passages(spark, odd_docs, no_docs):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choice(words) for _ in range(rng.randrange(20, 60))) for _ in range(50)]
    changed = items[7].split()
    changed[2] = "other"
    docs = [(1, "before. " + items[3].upper() + ", after " + items[4]), (2, " ".join(rng.choice(words) for _ in range(900))),
            (3, "x " * 50 + " ".join(changed)), (4, items[5][:len(items[5]) // 3]), (5, None), (6, "a b")]
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, "a b")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), bench).collect()
    pairs = {(r["doc_id"], r["item_id"]): r for r in found}
    expected = {(1, 3), (1, 4), (6, 99)}
    runs = len(changed) - 4
    if (runs - 3) / (runs + 3) >= 0.8:
        expected.add((3, 7))
    assert set(pairs) == expected
    assert pairs[1, 3]["start"] == 1 and pairs[1, 3]["similarity"] == 1
    assert decontamination.contaminated(odd_docs, bench).count() == 0
    assert decontamination.contaminated(no_docs, bench).count() == 0
    assert decontamination.contaminated(odd_docs, bench.limit(0)).count() == 0


def test_passages_with_moved_parts_like_a_search_through_all_windows(spark):
    rng = random.Random(7)
    new = iter(range(10_000))
    items = [[f"w{next(new)}" for _ in range(60)] for _ in range(3)]
    items += [[rng.choice("abc") for _ in range(40)] for _ in range(4)]
    noise = [[rng.choice("abcdefgh") for _ in range(70)] for _ in range(2)]
    docs = [noise[0] + item[cut:] + item[:cut] + noise[1] for item in items for cut in (10, 30)]
    docs += [noise[0] + item[:-5] for item in items] + [[rng.choice("abc") for _ in range(3000)]]

    def similarity(a, b):
        a, b = (Counter(zip(*[words[i:] for i in range(5)])) for words in (a, b))
        return (a & b).total() / (a | b).total()

    expected = {}
    for d, doc in enumerate(docs):
        for i, item in enumerate(items):
            best = max(range(len(doc) - 4), key=lambda s: similarity(doc[s:s + len(item)], item))
            score = similarity(doc[best:best + len(item)], item)
            if score >= 0.8:
                expected[d, i] = (best, len(doc[best:best + len(item)]), score)
    frames = [spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], f"{name} long, text string")
              for name, rows in (("doc_id", docs), ("item_id", items))]
    found = {(r[0], r[1]): tuple(r)[2:] for r in decontamination.contaminated(*frames).collect()}
    assert found == expected and {(0, 0), (1, 0), (2, 1), (3, 1)} <= set(found)


# Made-up addresses and numbers; the card number is a published test number.
PRIVATE = ("Mail a.b@mail.example.com, call +1 (017) 555-0123 or 10.1.2.300 and 10.1.2.3; "
           "card 4111 1111 1111 1111, not 4111 1111 1111 1112. é x@y z@w.de")


def test_personal_data_spans_and_masks(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, PRIVATE), (2, "nothing 12"), (3, None)], "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    base = {(r["kind"], PRIVATE[r["start"]:r["stop"]]) for r in rows if r["base"]}
    assert base == {("email", "a.b@mail.example.com"), ("phone", "+1 (017) 555-0123"), ("ip", "10.1.2.3"),
                    ("card", "4111 1111 1111 1111"), ("email", "z@w.de")}
    assert {r["doc_id"] for r in rows if r["kind"] is None} >= {2, 3}
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[1]["text"].startswith("Mail [EMAIL], call [PHONE] or ") and masked[1]["text"].endswith("x@y [EMAIL]")
    assert masked[2]["text"] == "nothing 12" and masked[3]["text"] is None
    same = personal_data.mask_personal_data(odd_docs)
    assert sorted(map(str, same.collect())) == sorted(map(str, odd_docs.collect()))
    assert personal_data.find_personal_data(no_docs).count() == 0


def test_added_spans_are_whole_and_plausible(spark):
    # Made-up addresses, numbers and tokens; reserved names and fictional numbers.
    hexes = [f"{i * 7919 + 10 ** 9:x}".rjust(8, "a") * 5 for i in range(30)]
    texts = ([f'api token = "{h}" in file {i}' for i, h in enumerate(hexes)]
             + [f"call phone (030) 555-01{i:02d} or write mail to jo{i} [at] example.org" for i in range(30)]
             + [f"order {i} of 2024, row 17 4 99, build 1234567890123456, version 10.20.300.{i}" for i in range(300)])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for part in (docs, docs.where("doc_id < 90")):  # the result must not depend on the other texts
        rows = personal_data.find_personal_data(part).where("kind is not null").collect()
        found = {(r["doc_id"], r["kind"], texts[r["doc_id"]][r["start"]:r["stop"]]) for r in rows}
        assert {(i, "secret", h) for i, h in enumerate(hexes)} <= found
        assert {(i + 30, "phone", f"(030) 555-01{i:02d}") for i in range(30)} <= found
        assert {(i + 30, "email", f"jo{i} [at] example.org") for i in range(30)} <= found
        assert len(found) == 90
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[0]["text"] == 'api token = "[SECRET]" in file 0' and masked[70]["text"] == texts[70]


def test_agreeing_labelers_are_trusted():
    votes = [((1, 1, 0), 90), ((-1, -1, 0), 200), ((1, -1, 1), 5), ((-1, -1, 1), 60)]
    chance = personal_data.reliabilities(votes)
    assert chance[0] > 0.9 and chance[1] < 0.1 and chance[3] < 0.3


@pytest.fixture(scope="module")
def toxic_model(spark):
    rng = random.Random(8)
    words = ["water", "people", "house", "little", "river", "never", "under", "working", "greenish", "window"]
    # made-up insults with changing endings
    docs = [(i, " ".join(rng.choice(words) for _ in range(60)) + " " + " ".join(
        f"zorgle{rng.choice(['d', 'rs', 'ful', 'in'])}" for _ in range(3)) * (i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(401, None)],
                                   "doc_id long, toxic int")
    return toxicity.train(frame, labels)


def test_disguised_insults_are_found(spark, toxic_model, odd_docs, no_docs):
    filler = "water people house little river never under working greenish window " * 5
    docs = spark.createDataFrame([(1, filler), (2, filler + "zorglest zorglen zorgley"),
                                  (3, filler + "zor.gled z*orglers zorxglein"), (4, None), (5, "")],
                                 "doc_id long, text string")
    found = {i: r["toxicity"] for i, r in by_id(toxicity.score(docs, toxic_model)).items()}
    assert found[2] > 0.5 and found[3] > 0.5
    assert max(found[1], found[4], found[5]) < 0.5
    scored = toxicity.score(odd_docs, toxic_model)
    assert scored.columns.count("toxicity") == 1 and scored.where("toxicity < 0.5").count() == len(ODD)
    assert toxicity.score(no_docs, toxic_model).count() == 0


def test_long_texts_are_as_toxic_as_their_parts(spark, toxic_model):
    filler = "water people house little river never under working greenish window " * 5
    # made-up insults, also with blanks between their letters
    parts = {1: "", 2: "zorglest zorglen zorgley ", 3: "z o r g l e s t z*orglers and z o r g l e n "}
    docs = spark.createDataFrame([(i, (filler + part) * 400) for i, part in parts.items()], "doc_id long, text string")
    found = {i: r["toxicity"] for i, r in by_id(toxicity.score(docs, toxic_model)).items()}
    assert found[1] < 0.5 and found[2] > 0.5 and found[3] > 0.5


def test_without_examples_every_text_is_clean(spark, odd_docs):
    model = toxicity.train(odd_docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score(odd_docs, model).where("toxicity < 0.5").count() == len(ODD)
