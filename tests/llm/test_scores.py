"""Toxicity, quality, encoding, language model and page text. Insults are made up."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from marquee.llm import bpe, language_model, pages, quality, toxicity
from tests.llm.conftest import ODD, prose


def test_disguised_words_are_found_and_exceptions_are_not():
    lexicon = toxicity.Lexicon.of_terms({"idiot": 5.0, "clown": 3.0}, ["clown fish"])
    find = lexicon.automaton()
    assert toxicity.features(toxicity.fold("What an ID10T!"), find) == toxicity.features(toxicity.fold("what an idiot"), find)
    assert toxicity.features(toxicity.fold("you іdіоt"), find)[0] > 1  # Cyrillic letters
    assert toxicity.features(toxicity.fold("a clown fish swims"), find) == (0.0, 0.0)
    assert toxicity.features(toxicity.fold("a clown swims"), find)[0] > 1
    assert toxicity.features(toxicity.fold("idiotic clownish"), find) == (0.0, 0.0)
    short, long = toxicity.fold("idiot"), toxicity.fold("idiot " + "fine " * 500)
    assert toxicity.features(short, find)[1] > toxicity.features(long, find)[1]


def test_learned_lexicon_separates(spark, documents):
    draw = random.Random(1)
    rows = []
    for k in range(400):
        words, toxic = prose(k, 60).split(), k % 4 == 0
        for _ in range(3 * toxic):
            words.insert(draw.randrange(60), draw.choice(["zorblax", "grumfit", "snar" + prose(k, 1)]))
        rows.append((" ".join(words), int(toxic)))
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows[:300] + [(None, 0), ("", None)], "text string, toxic int"))
    assert {" zorbiax ", " grumfit ", " snar"} <= set(lexicon.weights)  # l is folded to i
    scored = toxicity.score_toxicity(documents([t for t, _ in rows[300:]] + ODD), lexicon).collect()
    got = [r["score"] >= 0.7 for r in sorted(scored, key=lambda r: r["doc_id"])]
    assert got == [bool(t) for _, t in rows[300:]] + [False] * len(ODD)
    assert toxicity.keep_clean(documents([t for t, _ in rows[300:]]), lexicon, 0.7).count() == 75
    empty = toxicity.learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert len({r["score"] for r in toxicity.score_toxicity(documents(ODD), empty).collect()}) == 1


def test_repeated_windows_match_a_plain_count():
    draw = random.Random(2)
    for n in (0, 7, 8, 9, 60, 400):
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(n)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(n - 7))
        covered = {j for i in range(n - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert quality.repeated_words(words) == len(covered)


def test_junk_diverges_from_its_language(documents):
    clean = [prose(k, 150) for k in range(80)]
    shouting, signs = prose(200, 150).upper(), " ".join(f"{w}%%%" for w in prose(201, 150).split())
    lines = "same line here\nsame line here\n \n\nother " + prose(202, 30)
    docs = documents([*clean, shouting, signs, lines, *ODD], langs=["en"] * 82 + [None, "xx"] + ["en"] * 6)
    rows = {r["doc_id"]: r for r in quality.measure_quality(docs, quality.language_references(docs)).collect()}
    assert all(rows[k]["kept"] for k in range(80))
    assert not rows[80]["kept"] and not rows[80]["base_failed"] and not rows[81]["kept"]
    assert rows[81]["n_symbols"] == 450 and rows[82]["n_dup_lines"] == 1
    assert rows[88]["word_chars"] == sum(len(w.decode()) for w in ODD[5].encode().split()) and rows[89]["n_repeat_words"] == 30_000 and rows[89]["base_failed"]
    assert quality.measure_quality(documents([]), quality.language_references(documents([]))).count() == 0


def test_rare_words_of_a_task_are_counted():
    tally, text = quality._LanguageCounts(), " ".join(f"w{k}" for k in range(60_000)).encode()
    tally.add(pa.RecordBatch.from_pydict({"id": ["en"], "data": [text]}))
    found = tally.rows()
    assert sum(n for word, n in zip(found["word"], found["n"]) if word) == 60_000


def test_every_language_is_judged_by_its_own_reference(documents):
    # Made-up languages, each with common words of its own; the last has the fewest words.
    def text(k, n):
        draw = random.Random(k * 100 + n)
        return " ".join(f"{draw.choice('abcdefgh')}{chr(97 + k // 26)}{chr(97 + k % 26)}" for _ in range(n))

    texts = [text(k, 60 if k < 209 else 50) for k in range(210)]
    docs = documents([*texts, text(209, 45)], langs=[f"l{k}" for k in range(210)] + [None])
    rows = {r["doc_id"]: r for r in quality.measure_quality(docs, quality.language_references(docs)).collect()}
    assert len(rows) == 211 and all(r["kept"] and r["word_distance"] < 0.2 for r in rows.values())


@pytest.fixture(scope="module")
def ranks():
    return bpe.default_ranks()


def test_ids_equal_those_of_the_public_library(ranks):
    known = tiktoken.Encoding("ranks", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = bpe.Encoder(ranks), random.Random(3)
    texts = ["".join(draw.choices(draw.choice(["ab", "etaoin shr", "éèñß日本 \n\t", "'\"#!s"]), k=draw.choice([1, 9, 300]))) for _ in range(600)]
    for text in [*texts, "a" * 20_000, "=" * 5000 + prose(1, 50), "<|endoftext|>"]:
        assert np.frombuffer(encoder.encode(text), np.int32).tolist() == known.encode_ordinary(text)


def test_decoding_returns_the_bytes(documents, ranks):
    both = bpe.decode_ids(bpe.encode_texts(documents(ODD), ranks), ranks).collect()
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in both} == {k: t or "" for k, t in enumerate(ODD)}
    assert bpe.encode_texts(documents([]), ranks).count() == 0


def test_word_model_matches_plain_counts_and_probabilities_sum_to_one(documents):
    texts = [prose(k % 50, 40 + k % 50) for k in range(120)] + ODD[:6]
    model = language_model.fit_class_model(documents(texts))
    rows = {r["doc_id"]: r for r in language_model.score_texts(documents([*texts, "never seen words"]), model).collect()}
    counts = Counter(w for t in texts for w in language_model.tokens((t or "").encode()))
    total, types = counts.total(), len(counts)
    assert (model.n_tokens, model.n_words) == (total, types)
    for k, text in enumerate([*texts, "never seen words"]):
        found = language_model.tokens((text or "").encode())
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in found)
        assert math.isclose(rows[k]["base_score"], base, rel_tol=1e-9)
        assert (rows[k]["n_tokens"], rows[k]["n_known"]) == (len(found), sum(counts[w] > 0 for w in found))
    assert np.allclose((10.0 ** model.transitions).sum(1), 1)
    classes = {bytes(r["word"]): r["class"] for r in model.counts.collect()}
    mass = model.unseen / model.emitted
    for word, n in counts.items():
        own = classes[word]
        mass[own] += (n - model.discount) / model.emitted[own]
    assert np.allclose(mass, 1)
    endings = language_model.TypeOf({}, len(model.frequent))
    for k, text in enumerate([*texts, "never seen words"]):
        found = language_model.tokens((text or "").encode())
        own = [classes.get(w, model.class_of[endings[w]]) for w in found]
        score = sum(
            model.transitions[a, b] + math.log10((counts[w] - model.discount if counts[w] else model.unseen[b]) / model.emitted[b])
            for a, b, w in zip([own[-1], *own], own, found)
        )
        assert math.isclose(rows[k]["score"], score, rel_tol=1e-9)


def test_rare_words_join_the_class_of_words_used_alike(documents, monkeypatch):
    # Made-up sentences: names and verbs take turns, and no ending tells them apart.
    draw = np.random.default_rng(4)
    names, verbs = ([f"{kind}{k}xyz" for k in range(40)] for kind in "nv")
    texts = [" ".join(w for _ in range(20) for w in (draw.choice(names), draw.choice(verbs))) for _ in range(60)]
    monkeypatch.setattr(language_model, "LOOKED_UP", 40)
    model = language_model.fit_class_model(documents(texts))
    assert 0 < len(model.frequent) < 81
    found = {bytes(r["word"])[:1]: set() for r in model.counts.collect()}
    for r in model.counts.collect():
        found[bytes(r["word"])[:1]].add(r["class"])
    assert not found[b"n"] & found[b"v"]


def test_exchange_finds_alternating_classes():
    # Types 0-4 are always followed by types 5-9, and the other way round.
    pairs = np.zeros((10, 10))
    pairs[:5, 5:] = pairs[5:, :5] = np.random.default_rng(1).integers(5, 50, (5, 5))
    own = language_model.exchange(pairs, 2)
    assert len(set(own[:5])) == len(set(own[5:])) == 1 and own[0] != own[9]


def test_language_model_without_texts(documents):
    model = language_model.fit_class_model(documents([]))
    assert language_model.score_texts(documents(["some words"]), model).first()["n_known"] == 0
    assert language_model.score_texts(documents([]), model).count() == 0


STORY = "The story of the day is that it was a long one, and that all of the people who were in it had to say that it was not theirs."
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav><div class="cookie-notice">{STORY}</div>
<article><h1>Big &amp; new</h1><p><b>{STORY}<br><p>Short   end.</p><form><p>Your name</form><div class="ad">{STORY}</div></article>
<section id="comments"><p>{STORY}</p></section><aside>{STORY}</aside><!-- <p>{STORY}</p> --><footer>{STORY}</footer></body></html>"""


def test_main_text_of_a_page():
    assert pages.main_text(PAGE) == f"Big & new\n\n{STORY}\n\nShort end."
    plain = PAGE.replace("<article>", "<div>").replace("</article>", "</div>").replace(STORY + "<br>", STORY * 2)
    assert pages.main_text(plain).startswith(f"Big & new\n\n{STORY}{STORY}\n\nShort end.")
    assert pages.main_text("") == "" and pages.main_text("<p <a <b" * 2000) is not None


@pytest.mark.parametrize("tag", [
    '<svg class="icon" viewBox="0 0 9 9"/>', "<math/>", '<SVG aria-label="a > b" />', "<svg><path d='M0 0'/></svg>",
    "<button-group></button-group>", "<template-card>", "<svg-icon name=x></svg-icon>", "<button>Send</button>",
])
def test_text_after_elements_without_text_is_kept(tag):
    assert pages.main_text(f"<article><p>{STORY}</p>{tag}<p>{STORY}</p></article>") == f"{STORY}\n\n{STORY}"


@pytest.mark.parametrize("around", [
    '<div class="elementor-widget-container">{}</div>', '<div class="site no-sidebar"><main><article>{}</article></main></div>',
    '<div class="post social-enabled">{}</div>', '<div id="sidebar"><main>{}</main></div>'])
def test_names_of_containers_do_not_hide_the_article(around):
    rest = f'<div class="comments"><p>{STORY}</p></div><div class="cookie-notice">{STORY}</div><ul class="nav-menu"><li>Home</li></ul>'
    assert pages.main_text(f"<body>{around.format(f'<p>{STORY} {STORY}</p>' * 2)}{rest}</body>") == "\n\n".join([f"{STORY} {STORY}"] * 2)


@pytest.mark.parametrize("text", [
    "Старый дом у реки принадлежал семье уже много лет, и никто из них никогда там не жил, хотя все знали дорогу к нему и помнили запах яблок.",
    "La vecchia casa vicino al fiume apparteneva alla famiglia da molti anni, ma nessuno di loro vi aveva mai abitato, anche se tutti conoscevano la strada.",
    "河边的老房子多年来一直属于这个家庭，但他们中没有人曾经住在那里，虽然大家都知道通往它的路，也记得苹果的气味和花园里的阳光以及冬天的雪和夏天的雨声还有远处的钟声。"])
def test_languages_without_stop_words_keep_their_text(text):
    page = f"<body><nav><a href='x'>{text}</a></nav><div><p>{text}</p><p>{text}{text}</p></div><footer>{text}</footer></body>"
    assert pages.main_text(page) == f"{text}\n\n{text}{text}"


def test_odd_pages(spark):
    rows = [(1, None, "u"), (2, "", None), (3, PAGE, "u"), (3, PAGE, "u"), (4, "<", "u"), (5, "</p></div>" * 500, "u")]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id bigint, html string, text string"), "page_id", "html").collect()
    assert [len(r["text"]) > 0 for r in got] == [False, False, True, True, False, False]


def test_tokenizer_folder_is_named_by_the_environment(ranks):
    assert len(ranks) > 50_000 and os.environ["TOKENIZER_DIR"]
