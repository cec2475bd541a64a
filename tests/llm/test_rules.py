"""Quality rules, secrets, source mixing and toxicity on small rows."""

from __future__ import annotations

from collections import Counter

from martforge.llm.line_quality import judge_documents
from martforge.llm.secrets import find_secrets
from martforge.llm.source_mix import mix_sources, take_mixture
from martforge.llm.toxicity import score_toxicity


def test_boilerplate_is_removed_and_depleted_documents_go(spark):
    # Made-up site: every page has the same footer; some pages hold nothing else.
    footer = "Copyright 2020 all rights reserved by the owner of this site"
    # Digits do not tell lines apart, so each page has a name in letters.
    names = [chr(97 + i % 20) + chr(97 + i // 20) for i in range(40)]
    rows = [(i, "site", f"page {name} tells a story of its own with many new words\n{footer}") for i, name in enumerate(names)]
    rows += [(100 + i, "site", footer) for i in range(5)] + [(200, None, None), (201, "site", "")]
    got = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert all(got[i].kept and footer not in got[i].clean_text for i in range(40))
    assert not any(got[i].kept for i in (100, 101, 102, 103, 104, 200, 201))


def test_long_lines_are_boilerplate_on_a_host_of_any_size(spark):
    # Made-up host of 1,500 documents; 25 of them share a licence text, 25 a short line.
    licence = "this text may be copied and changed by all who name its first author"
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}{w}" for w in "abcdefghijkl")
    rows = [(i, "host", own(i) + ("\n" + licence if i < 25 else "\nread more" if i < 50 else "")) for i in range(1500)]
    rows += [(1500, "host", own(1500))] * 25
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.boilerplate_words for r in judge_documents(df).collect()}
    assert got == {i: 14 if i < 25 else 0 for i in range(1501)}


def test_repeated_windows(spark):
    df = spark.createDataFrame([(1, "s", "a b c d e f x a b c d e f y")], "doc_id long, source string, text string")
    row = judge_documents(df).first()
    assert (row.n_words, row.n_repeat_words, row.base_failed) == (14, 12, True)


def test_weak_parts_need_a_partner(spark):
    # The keys are made up for the test.
    token = "aB3dE6gH9jK2mN5pQ8sT1vW4"
    rows = [(1, f"see {token}"), (2, f"https://db.example.org/x {token}"), (3, "password: hunter2hunter2"), (4, None), (5, "")]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: ["endpoint", "word"], 3: ["assign"], 4: [], 5: []}


def test_reach_is_measured_between_parts(spark):
    # The key and the account are made up for the test.
    token, account = "aB3dE6gH9jK2mN5pQ8sT1vW4" * 20, "user=somebody"
    gaps = {1: 1, 2: 198, 3: 199}
    rows = [(i, f"{token} {'.' * (n - 1)} {account}") for i, n in gaps.items()]
    rows += [(10 + i, f"{account} {'.' * (n - 1)} {token}") for i, n in gaps.items()] + [(20, f"{token} {'.' * 199} {account}")]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: ["word", "account"] for i in gaps} | {10 + i: ["account", "word"] for i in gaps} | {20: []}


def test_sources_come_near_their_targets(spark):
    rows = [(i, ("a", "b", None)[i % 3] if i % 2 else "a", "word " * (i % 7)) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(df).collect()
    assert sorted(mixed) == sorted(mix_sources(df.repartition(7)).collect())
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 10
    assert mix_sources(df.where("doc_id < 0")).count() == 0


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults in every other document.
    rows = [(i, f"plain words number n{i} and more " + ("zzfool zzfoolish" if i % 2 else "calm"), i % 2) for i in range(200)]
    df = spark.createDataFrame([*rows, (999, None, 0)], "doc_id long, text string, toxic int")
    scored = score_toxicity(df.drop("toxic"), df.where("doc_id < 100").select("doc_id", "toxic")).collect()
    assert {r.doc_id for r in scored if r.is_toxic} == {i for i, _, toxic in rows if toxic}
    assert not score_toxicity(df.drop("toxic"), df.limit(0).select("doc_id", "toxic")).where("is_toxic").count()


def test_columns_with_the_names_of_inner_ones_are_kept(spark):
    rows = [(i, "s", f"password = made-up-{i:04}\nsome words", "k", "t", 7) for i in range(4)] + [(9, "s", None, None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, key string, text_key string, copies int")
    want = [(r[0], *r[3:]) for r in rows]
    for found in (judge_documents(df), find_secrets(df)):
        assert sorted(map(tuple, found.select("doc_id", "key", "text_key", "copies").collect())) == want
    taken = take_mixture(df, least=1.0).select("doc_id", "key", "text_key", "copies").collect()
    assert set(map(tuple, taken)) == set(want) and max(Counter(r.doc_id for r in taken).values()) <= 2
