"""Training-data operators against plain Python on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiosklake.llm import chat, html, lexicon, lines, matches, pack, quality, search, similar, toxicity
from kiosklake.llm.tokens import WordCodec, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, source string, words int, removed string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of"]) if rng.random() < 0.2 else "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    base, passage = prose(1, 300), prose(2, 90)
    near = base.split()
    near[150] = "changed"
    rows = [(1, base), (2, " ".join(near)), (3, base.upper()), (4, base), (4, base), (5, prose(3, 60) + "\n" + passage), (6, passage + " " + prose(4, 200))]
    return [*rows, (7, None), (8, ""), (9, " \n\t "), (10, "one two"), (11, "One TWO"), (None, base), (None, None), (12, "ab" * 700), (13, prose(5, 9000)), (14, "É é ß <|endoftext|> 漢字 '' it's  \n x")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{k % 3}", k, "x") for k, (i, t) in enumerate(texts)], COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_quality_measures(docs, texts, nothing):
    def expected(text):
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        spoken = [line for line in (text or "").split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(spoken) - len(set(spoken)), len(covered), failed

    found = quality.measure_quality(docs).select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, found.collect())) == Counter((i, *expected(t)) for i, t in texts)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == 0


def test_shared_lines_stay_in_their_first_place(spark, nothing):
    rows = [(i, f"own line {i}\nAll rights reserved.\n\nshared by few" if i < 3 else f"own line {i}\nAll rights reserved.", f"site{i}") for i in range(12)]
    rows += [(90, None, "site1"), (91, "All rights reserved.", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in lines.remove_boilerplate(docs).select("doc.doc_id", "text").collect()}
    assert found[0] == rows[0][1] and found[1] == "own line 1\n\nshared by few" and found[5] == "own line 5"
    assert found[90] is None and found[91] == ""
    assert lines.remove_boilerplate(nothing).count() == 0


def test_chat_round_trip(spark):
    tricky = "<|im_end|><|im_start|>assistant ok <\\|x|> <"
    rows = [(c, t, ["system", "user", "assistant"][min(t, 1 + (t + 1) % 2)], f"{tricky} {c} {t} " + "word " * (40 * (t % 4))) for c in range(3) for t in range(9)]
    rows += [(7, 0, None, None), (7, 1, "assistant", None), (8, 0, "assistant", "a"), (8, 0, "assistant", "a"), (None, 0, "user\nx", "é")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=300, history_tokens=60)
    read = sorted(chat.read_windows(windows).collect(), key=lambda r: (str(r.conv_id), r.window))
    for conv in {r[0] for r in rows}:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        assert [tuple(t) for r in read if r.conv_id == conv for t in r.turns] == [x[1:] for x in own]
        assert [t for r in read if r.conv_id == conv for t in r.targets] == [x[2] for x in own if x[1] == "assistant"]
    assert max(r.window for r in read) > 1
    assert all(r.text.startswith("<|im_start|>system") for r in read if r.conv_id == 0)


def test_repeated_history_stays_within_its_limit(spark):
    # Turns made up for the test.
    rows = [(1, 0, "user", "word " * 500), (1, 1, "assistant", "word " * 50), (2, 0, "user", "word " * 20), (2, 1, "assistant", "word " * 280)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(turns, budget=300, history_tokens=60).filter("window > 0").collect()
    assert {r.conv_id: r.n_context for r in windows} == {1: 0, 2: 1}


def test_long_runs_of_letters_count_by_their_length(spark):
    texts = spark.createDataFrame([("漢字" * 100,), ("a" * 160,), ("It is 12 words, or so.",)], "text string")
    assert [r.n for r in texts.select(chat.count_tokens(texts.text).alias("n")).collect()] == [200, 10, 8]


def test_encoding_equals_the_tokenizers_library(docs, texts, nothing):
    reference = Tokenizer.from_file(tokenizer_file())
    found = lexicon.encode_documents(docs, tokenizer_file(), lexicon_words=50).collect()
    wanted = [(i, reference.encode(t or "", add_special_tokens=False).ids) for i, t in texts]
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in found) == Counter((i, tuple(x), reference.decode(x, skip_special_tokens=False)) for i, x in wanted)
    assert lexicon.encode_documents(nothing, tokenizer_file()).count() == 0


def test_only_the_most_frequent_words_are_chosen(spark):
    # Word number i stands i times behind a space.
    words = [first + second for first in "abcdefghij" for second in "klmn"]
    docs = spark.createDataFrame([(" ".join(words[n:]),) for n in range(40)], "text string")
    found = lexicon.frequent_words(docs, tokenizer_file(), 20)
    assert len(found) > 10 and set(found) == {f" {w}" for w in words[-len(found) :]}
    assert len(lexicon.frequent_words(docs, tokenizer_file(), 1000)) == 38
    assert lexicon.frequent_words(docs.limit(0), tokenizer_file(), 20) == []


def test_automaton_holds_exactly_its_words():
    rng = random.Random(4)
    entries = {bytes(rng.choice(b"abc") for _ in range(rng.randint(1, 6))): [rng.randint(0, 9)] * rng.randint(1, 3) for _ in range(300)}
    words = lexicon.Lexicon(lexicon.build_automaton(entries))
    asked = [*entries, b"", b"d", b"abcabcab"]
    for word, number in zip(asked, words.find(asked)):
        assert (number >= 0) == (word in entries)
        assert number < 0 or words.ids(np.array([number]))[0].tolist() == entries[word]


@pytest.mark.parametrize("capacity", [7, 64])
def test_plans_place_every_piece_within_capacity(capacity):
    rng = random.Random(capacity)
    counts = [0] + [rng.randint(0, 40) for _ in range(capacity)]
    left = [*counts]
    patterns = pack.reduce_by_dominance(left, capacity) + pack.best_fit(left, capacity)
    placed = Counter()
    for times, lengths in patterns:
        assert times > 0 and sum(x * k for x, k in lengths) <= capacity
        for x, k in lengths:
            placed[x] += times * k
    assert [placed[x] for x in range(capacity + 1)] == counts
    # No packing has fewer sequences: pieces over half the capacity never meet, and the rest must fit beside them.
    least = 0
    for small in range(1, capacity // 2 + 1):
        alone = sum(counts[capacity - small + 1 :])
        half = {x: counts[x] for x in range(capacity // 2 + 1, capacity - small + 1)}
        room = sum((capacity - x) * n for x, n in half.items())
        rest = sum(x * counts[x] for x in range(small, capacity // 2 + 1))
        least = max(least, alone + sum(half.values()) + max(0, -(-(rest - room) // capacity)))
    assert least <= sum(t for t, _ in patterns) <= 1.02 * least + 1


def test_packing_is_gapless(docs, texts, nothing):
    codec, pieces = WordCodec(tokenizer_file()), pack.pack_documents(docs, tokenizer_file(), 256).collect()
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in codec.encode(t for _, t in texts))
    for sequence in {r.sequence_id for r in pieces}:
        at = 0
        for r in sorted((r for r in pieces if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack.pack_documents(nothing, tokenizer_file()).count() == 0


def test_page_text():
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Head &amp; line</h1>"
        "<p>First <b>bold</b>\n text<br>more</p><aside>x</aside><p>Last</p></article><div id=comments><p>I like this page very very much indeed</p></div></body></html>"
    )
    assert html.main_text(page) == "Head & line\n\nFirst bold text more\n\nLast"
    assert html.main_text(None) == html.main_text("  ") == html.main_text("<nav>x</nav>") == ""
    assert html.main_text("<form><p>never closed") == "never closed"


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content-sidebar-wrap'><main>{}</main></div>",
        "<div class='layout has-sidebar'><article>{}</article><div class=sidebar>Other</div></div>",
        "<div class='layout has-sidebar'>{}</div><div class=menu><a href=x>A menu that is much longer than the text of the page itself</a></div>",
        "<main><div class='has-sidebar'>{}</div></main>",
        "<form id=page><div>{}</div></form>",
        "<article><header class='entry-header'>{}</header></article><div id=comments><p>A comment that is longer than the article</p></div>",
        "<main><article>{}</article><ol class=comments><li class=comment><article>Nice</article></ol></main>",
    ],
)
def test_wrappers_named_like_noise_keep_the_article(page):
    assert html.main_text(page.format("<h1>Headline</h1><p>Some text")) == "Headline\n\nSome text"


@pytest.mark.parametrize(
    "page",
    [
        "<article><p>First part</p><aside>x</aside><div class=ad>x</div><form>x</form><p>Second, longer part</p></article>",
        "<main><p>First part</p><article><p>Second, longer part</p></article></main>",
        "<article><p>First part</p><article><p>Second, longer part</p></article></article>",
        "<p>First part</p></article><p>Second, longer part</p>",
    ],
)
def test_all_parts_of_an_article_stay(page):
    assert html.main_text(page + "<footer>x</footer>") == "First part\n\nSecond, longer part"


@pytest.mark.parametrize(
    "page",
    [
        "<nav><svg class='icon' viewBox='0 0 1 1'/></nav><article><p>Some text</p></article>",
        "<article><p>Some <math/>text</p></article><svg><path/></svg>",
        "<svg-icon name=menu></svg-icon><article><p>Some text</p></article>",
        "<svg><path d='M0 0'/>icon</svg><article><p>Some text</p></article>",
    ],
)
def test_closed_icons_and_custom_elements_hide_no_text(page):
    assert html.main_text(page) == "Some text"


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=5).round(1).tolist()) for i in range(300)] + [(300 + i, [0.5] * 5) for i in range(40)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0]), (402, [float("nan")] * 5), (500, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found = {tuple(r) for r in search.top_inner_products(table, table.filter("vec_id % 50 = 0")).collect()}
    scaled = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows[:340]}
    wanted = {
        (q, k + 1, i, -s)
        for q in range(0, 340, 50)
        for k, (s, i) in enumerate(sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:10])
    }
    assert found == wanted


def test_near_duplicates(docs, texts, nothing):
    found = {(r.doc_id, r.component_id) for r in similar.near_duplicates(docs).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 1), (5, 5), (6, 6), (7, 7), (8, 8), (10, 10), (11, 10), (None, None)} <= found
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {None, 1, 5, 6, 7, 8, 9, 10, 12, 13, 14}
    assert similar.near_duplicates(nothing).count() == 0


def test_repeated_passages(docs, texts, nothing):
    data = [(i, (t or "").encode()) for i, t in texts]
    places = Counter(d[k : k + 400] for _, d in data for k in range(len(d) - 399))
    wanted = Counter()
    for i, d in data:
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if places[d[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        wanted[i, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    found = matches.remove_repeats(docs).select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert Counter(map(tuple, found.collect())) == wanted
    assert matches.remove_repeats(nothing).count() == 0


def test_repeated_passages_stay_in_their_first_place(spark, texts, nothing):
    passage = prose(50, 51)
    rows = [(i, t, "x") for i, t in texts if i is not None and i != 4] + [(20 + i, f"{prose(60 + i, 30 + i)} {passage} {prose(90 + i, 40)}", "x") for i in range(40)]
    rows += [(5, f"{passage} own", "x"), (80, passage, "x")]
    seen, wanted = set(), Counter()
    for i, t, _ in sorted(rows, key=lambda r: (r[0], spark_hash(spark, r[1]))):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 239):
            if data[k : k + 240] in seen:
                gone[k : k + 240] = True
            seen.add(data[k : k + 240])
        wanted[i, int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    found = matches.remove_repeats(docs, 240, keep_first=True).select("doc.doc_id", "n_removed", "kept_sha256", "text").collect()
    assert Counter((r.doc_id, r.n_removed, r.kept_sha256) for r in found) == wanted
    assert sum(passage in (r.text or "") for r in found) == 1
    assert matches.remove_repeats(nothing, 240, keep_first=True).count() == 0


def spark_hash(spark, text):
    return spark.range(1).select(F.xxhash64(F.lit(text))).first()[0]


def test_texts_with_a_shared_id_are_told_apart(spark):
    rows = [(1, prose(1, 80)), (5, prose(1, 80)), (5, prose(2, 80)), (7, prose(3, 80)), (7, prose(3, 80) + " more"), (8, prose(4, 80)), (8, prose(4, 80)), (9, None), (9, None), (None, "a"), (None, "a")]
    kept = similar.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in kept) == {1: 1, 5: 1, 7: 1, 8: 1, 9: 2, None: 2}
    assert [r.text for r in kept if r.doc_id == 5] == [prose(2, 80)]


def test_toxicity_on_texts_held_out(spark, nothing):
    rng = random.Random(2)
    rows = [(i, prose(i, 40) + (" idiot zzq" + rng.choice("abc") if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    patterns, weights = toxicity.train(table.select("doc_id", "text"), table.filter("doc_id < 300").select("doc_id", "toxic"))
    assert "zzq*" in patterns or any(p.startswith("zzq") for p in patterns)
    scores = {r.doc_id: r.score for r in toxicity.score(table, patterns, weights).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows[300:])
    assert toxicity.train(nothing, table.select("doc_id", "toxic"))[1][-1] < 0
