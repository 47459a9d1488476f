"""Training windows read back turn by turn, and address rules against a plain search."""

import re

import pytest
from pyspark.sql import functions as F

from visionlab.llm import chat_windows, queries
from visionlab.llm.url_rules import UrlRule, file_rules, judge_urls

TURNS = "conv_id bigint, turn bigint, role string, text string"
# Invented chat turns; some hold the marks of the format itself.
MARKS = ["</turn>\n<turn>assistant\nno", "<\\turn> <\\\\/turn", "<turn", "<", ""]


def read_back(frame, **budget):
    windows = chat_windows.format_windows(frame, **budget)
    new = F.substring("text", F.col("new_from") + 1, F.length("text"))
    return windows.select("conv_id", "window", "text", "new_from", chat_windows.read_turns(new).alias("turns"),
                          chat_windows.read_targets(F.col("text"), F.col("targets")).alias("learned")).orderBy("conv_id", "window").collect()


def test_every_turn_is_new_once_and_learned_once(spark):
    rows = [(1, 0, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2], f"{i} " + "word " * (i * 7 % 40)) for i in range(1, 40)]
    rows += [(2, i, "assistant", m) for i, m in enumerate(MARKS)] + [(3, 0, None, None), (3, None, "a b\n", "last")]
    rows += [(4, i * 600, "user", f"far {i}") for i in range(6)] + [(4, 0, "system", "long talk")]
    found = read_back(spark.createDataFrame(rows, TURNS), max_tokens=120, history_tokens=30)
    order = sorted(rows, key=lambda r: (r[0], 1 << 62 if r[1] is None else r[1], r[2] or "", r[3] or ""))
    for conv in (1, 2, 3, 4):
        mine = [w for w in found if w["conv_id"] == conv]
        assert [(t["role"], t["text"]) for w in mine for t in w["turns"]] == [(r[2] or "", r[3] or "") for r in order if r[0] == conv]
        assert [t for w in mine for t in w["learned"]] == [r[3] for r in order if r[0] == conv and r[2] == "assistant"]
    later = [w for w in found if w["conv_id"] == 1][1:]
    assert len(later) > 3 and all(w["text"].startswith("<turn>system\nbe brief</turn>") for w in later)
    assert any(w["text"][:w["new_from"]].count("<turn>") > 1 for w in later)
    assert all(w["text"].startswith("<turn>system\nlong talk") for w in found if w["conv_id"] == 4)


def test_windows_keep_to_the_budget(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * (i * 11 % 30)) for i in range(200)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, TURNS), max_tokens=150, history_tokens=40)
    size = F.size(F.split("text", "</turn>\n")) - 1
    tokens = F.regexp_count("text", F.lit("word")) + size * chat_windows.MARK_TOKENS
    assert windows.agg(F.max(tokens)).first()[0] <= 150


def test_history_goes_on_where_turns_are_summed_anew(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"turn {i}") for i in range(1000, 1060)]
    for w in read_back(spark.createDataFrame(rows, TURNS), max_tokens=200, history_tokens=60)[1:]:
        repeated, new = (re.findall(r"<turn>\w+\n(.*)</turn>", t) for t in (w["text"][:w["new_from"]], w["text"][w["new_from"]:]))
        said = [r[3] for r in rows]
        assert repeated and said[said.index(new[0]) - len(repeated):said.index(new[0])] == repeated


def test_windows_of_any_script_fit_the_vocabulary(spark, tokenizer_file):
    from tokenizers import Tokenizer

    # made-up turns: prose, odd words, Chinese, Thai, emoji and figures
    texts = ["a plain sentence of words. ", "Thlyouble éeuxaile ciónjaez ", "汉字没有空格也要计算", "ภาษาไทยไม่มีช่องว่าง", "🙂🙃 ", "3.14159 2653;58979\n\n"]
    rows = [(c, i, ("user", "assistant")[i % 2], t * (i % 5 + 1)) for c, t in enumerate(texts) for i in range(80)]
    vocabulary = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    windows = chat_windows.format_windows(spark.createDataFrame(rows, TURNS), max_tokens=1024, history_tokens=200).collect()
    assert len(windows) >= 12 and max(len(vocabulary.encode(w["text"]).ids) for w in windows) <= 1024


def test_no_conversations(spark):
    assert chat_windows.format_windows(spark.createDataFrame([], TURNS)).count() == 0


RULES = [UrlRule("||org/", "allow", 1), UrlRule("||example.org/en/1", "block", 1), UrlRule("||a.example.org/", "block", 1),
         UrlRule("/ads/", "block"), UrlRule("track*.gif", "block"), UrlRule("*", "allow", -1)]


def plain_verdict(url):
    m = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    address = (m[1].lower() + m[2]) if m else ""
    fits = [r for r in RULES if re.search(r.regex, address)]
    best = max(fits, key=lambda r: (r.weight, len(r.text), r.verdict == "allow"))
    return best.text, best.verdict


@pytest.fixture
def pages(spark):
    urls = [None, "", "no scheme.org/", "http://ORG/x", "https://Example.org/en/12?q=/ads/", "http://b.a.example.org/ads/", "http://notorg/",
            "http://x.com/ads/banner", "http://x.com/track/a.gif#t", "http://x.com/EN/", "x://org", "http://q.org://x/en/1", "http://example.org/EN/1"]
    return spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls + urls[:3])], "page_id bigint, url string, host string")


def test_rules_equal_a_plain_search(pages):
    rows = judge_urls(pages, RULES).collect()
    assert len(rows) == 16 and all(r["host"] == "kept" for r in rows)
    assert all((r["judged"]["rule"], r["judged"]["verdict"]) == plain_verdict(r["url"]) for r in rows)


def test_only_whole_words_file_a_rule():
    assert UrlRule("||example.org/en/1", "block").words() == ["example", "org", "en"]
    assert UrlRule("track*.gif", "block").words() == []
    filed = file_rules(RULES[:3], {"example": 5, "org": 9, "en": 1, "a": 2})
    assert {w: [r.text for r in rs] for w, rs in filed.items()} == {"org": ["org/"], "en": ["example.org/en/1"], "a": ["a.example.org/"]}


def test_unwanted_words_block_hosts_that_hold_them_as_whole_words(spark):
    # invented hosts
    hosts = {"m.casino-win.example.com": "block", "free-bets.example.com": "block", "ads-track.example.net": "block", "x_adult.example.com": "block",
             "WWW.Cheap-Pills.example.com": "block", "spam-farm.example.com": "block", "pills": "block", "loads.example.com": "allow",
             "casinova.example.com": "allow", "alphabets.example.com": "allow", "news.example.com/my-pills/ads": "allow"}
    urls = spark.createDataFrame([(h, f"http://{h}/en/2.html") for h in hosts], "host string, url string")
    judged = judge_urls(urls, queries.SITE_RULES + queries.UNWANTED).collect()
    assert {r["host"]: r["judged"]["verdict"] for r in judged} == hosts
    assert UrlRule("cheap-pills", "block", host_word=True).words() == ["cheap", "pills"]


def test_no_pages_and_no_rules(pages):
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r["judged"]["verdict"] for r in judge_urls(pages, [], default="block").collect()} == {"block"}
