"""Plain Python reference results for the tiny corpus. Each function is named after its plan."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean, median

from phraselight import ScoringOptions, StopList, StopMatch
from tests.brute_force import (
    count,
    document_score,
    lines,
    matches,
    phrase_scores,
    tokens,
)
from tests.tiny_corpus import (
    DOCUMENTS,
    FEED,
    FOLDERS,
    KEYWORDS,
    MULTILINGUAL,
    RATINGS,
    SAVED_TEXTS,
    STOPS,
)

_CRAWL = list(DOCUMENTS.values())
_WORDS, _PAIRS = count(_CRAWL, STOPS)
_HELD = {doc_id: set(count([text], STOPS)[1]) for doc_id, text in DOCUMENTS.items()}
_LINES = {name: lines("\n".join(bodies)) for name, bodies in FOLDERS.items()}
_GROUPS = {
    name: [
        text for doc_id, text in DOCUMENTS.items() if (KEYWORDS[doc_id] or "") == name
    ]
    for name in ("", "B", "a")
}


def _rank_scores(scores, k=None):
    """Return (key, score, rank) rows by descending score (nine significant digits), then key."""
    ranked_keys = sorted(scores, key=lambda key: (-float(f"{scores[key]:.8e}"), key))
    return [(key, scores[key], rank) for rank, key in enumerate(ranked_keys[:k], 1)]


def _scores(background, options=ScoringOptions()):
    matched = {
        doc_id: matches([text], background, STOPS, options)
        for doc_id, text in DOCUMENTS.items()
    }
    return {doc_id: document_score(phrases)[1] for doc_id, phrases in matched.items()}


def _score_foreground_phrases(foreground, background, stop_list=STOPS, metric="score"):
    scores = phrase_scores(foreground, background, stop_list)
    return {
        phrase: getattr(score, metric)
        for phrase, score in scores.items()
        if score.fg_count
    }


def _extract_ngrams(text, size):
    doc_tokens = tokens(text)
    word_counts = count([text], STOPS)[0]
    ngrams = (
        tuple(doc_tokens[start : start + size])
        for start in range(len(doc_tokens) - size + 1)
    )
    return [ngram for ngram in ngrams if all(word in word_counts for word in ngram)]


def _phraseness(phrase):
    p = (_PAIRS[phrase] + 1) / (len(_PAIRS) + _PAIRS.total())
    p_independent = math.prod(
        (_WORDS[word] + 1) / (len(_WORDS) + _WORDS.total()) for word in phrase.split()
    )
    return p * math.log(p / p_independent)


def closest_background():
    counts = {name: count(bodies, STOPS)[0] for name, bodies in FOLDERS.items()}
    vocabulary = set().union(*counts.values())
    for doc_id, text in DOCUMENTS.items():
        if known_words := [word for word in tokens(text) if word in vocabulary]:
            log_likelihoods = {
                name: fmean(
                    math.log((freqs[w] + 1) / (len(vocabulary) + freqs.total()))
                    for w in known_words
                )
                for name, freqs in counts.items()
            }
            name, log_likelihood, _ = _rank_scores(log_likelihoods)[0]
            yield doc_id, name, len(known_words), -log_likelihood
        else:
            yield doc_id, None, 0, None


def grow_long_phrases():
    doc_freqs = Counter(
        ngram
        for text in _CRAWL
        for size in range(2, 9)
        for ngram in set(_extract_ngrams(text, size))
    )
    frequent = {ngram for ngram, n_docs in doc_freqs.items() if n_docs >= 5}
    subphrases = {part for ngram in frequent for part in (ngram[1:], ngram[:-1])}
    return [
        (" ".join(ngram), len(ngram), doc_freqs[ngram])
        for ngram in frequent - subphrases
    ]


def expand_topic_phrases():
    for name, seed in SAVED_TEXTS.items():
        top_phrases = set()
        for iteration in (1, 2, 3):
            added_docs = [
                DOCUMENTS[doc_id]
                for doc_id, phrases in _HELD.items()
                if phrases & top_phrases
            ]
            scores = _score_foreground_phrases([seed, *added_docs], _CRAWL)
            ranked = _rank_scores(
                {phrase: s for phrase, s in scores.items() if _PAIRS[phrase] >= 3}, 10
            )
            yield from ((name, iteration, *row, len(added_docs)) for row in ranked)
            top_phrases = {row[0] for row in ranked}


def keyword_word_mixture():
    for name, texts in _GROUPS.items():
        counts = count(texts, STOPS)[0]
        p_topic = {word: n / counts.total() for word, n in counts.items()}
        for _ in range(10):
            expected_counts = {
                word: n
                * 0.2
                * p_topic[word]
                / (0.2 * p_topic[word] + 0.8 * _WORDS[word] / _WORDS.total())
                for word, n in counts.items()
            }
            p_topic = {
                word: n / sum(expected_counts.values())
                for word, n in expected_counts.items()
            }
        yield from (
            (name, word, counts[word], *rest)
            for word, *rest in _rank_scores(p_topic, 20)
        )


def search_by_phrases():
    for name, seed in SAVED_TEXTS.items():
        scores = _score_foreground_phrases([seed], _CRAWL)
        matched = {
            doc_id: phrases & set(scores)
            for doc_id, phrases in _HELD.items()
            if phrases & set(scores)
        }
        doc_scores = {
            doc_id: sum(map(scores.get, phrases)) for doc_id, phrases in matched.items()
        }
        yield from (
            (name, doc_id, len(matched[doc_id]), *rest)
            for doc_id, *rest in _rank_scores(doc_scores, 20)
        )


def score_trigrams():
    fg_counts, bg_counts = (
        Counter(trigram for text in corpus for trigram in _extract_ngrams(text, 3))
        for corpus in (_CRAWL, _LINES["general"])
    )
    denominator = len(_WORDS) + len(bg_counts) + _WORDS.total()
    for trigram, n in fg_counts.items():
        p, q = (
            (c[trigram] + 1) / (len(fg_counts | bg_counts) + c.total())
            for c in (fg_counts, bg_counts)
        )
        p_independent = math.prod((_WORDS[word] + 1) / denominator for word in trigram)
        metrics = p * math.log(p / p_independent), p * math.log(p / q)
        yield " ".join(trigram), n, bg_counts[trigram], *metrics, sum(metrics)


def score_revisions():
    latest = {doc_id: (None, text) for doc_id, text in DOCUMENTS.items()}
    valid_fetches = [
        (ts, fetch_id, doc_id, text)
        for fetch_id, doc_id, text, _, gone, ts, _ in FEED
        if doc_id and ts and not gone
    ]
    for _, fetch_id, doc_id, text in sorted(valid_fetches):
        previous_id, background = latest.get(doc_id, (None, None))
        yield fetch_id, doc_id, previous_id, *document_score(
            matches([text], [background], STOPS)
        )
        latest[doc_id] = fetch_id, text


def source_top_phrases():
    for lang, source in {row[2:] for row in MULTILINGUAL}:
        foreground = [
            row[1] for row in MULTILINGUAL if row[2] == lang and row[3] == source
        ]
        background = [
            row[1] for row in MULTILINGUAL if row[2] == lang and row[3] != source
        ]
        term_freqs = Counter(
            token for text in foreground + background for token in tokens(text)
        )
        doc_freqs = Counter(
            token for text in foreground + background for token in set(tokens(text))
        )
        stop_words = sorted(
            term_freqs, key=lambda token: (-doc_freqs[token], -term_freqs[token], token)
        )[:50]
        scores = _score_foreground_phrases(
            foreground, background, StopList.of(stop_words, StopMatch.EXACT)
        )
        yield from (
            (lang or "", source or "", *row) for row in _rank_scores(scores, 10)
        )


def corpus_collocations():
    ranked = _rank_scores({phrase: _phraseness(phrase) for phrase in _PAIRS}, 1000)
    return [(phrase, _PAIRS[phrase], *rest) for phrase, *rest in ranked]


def phrase_contexts():
    top_phrases = {row[0] for row in _rank_scores(_PAIRS, 20)}
    for doc_id, doc_tokens in zip(DOCUMENTS, map(tokens, _CRAWL)):
        for i, phrase in enumerate(map(" ".join, pairwise(doc_tokens))):
            if phrase in top_phrases:
                yield doc_id, i + 1, phrase, " ".join(doc_tokens[:i][-5:]), " ".join(
                    doc_tokens[i + 2 :][:5]
                )


def phrase_spellings():
    spelling_counts = defaultdict(Counter)
    for text in _CRAWL:
        for spelling in map(" ".join, pairwise(re.findall(r"\w+", text or ""))):
            spelling_counts[spelling.lower()][spelling] += 1
    for phrase, n in _PAIRS.items():
        variants = spelling_counts[phrase]
        yield phrase, _rank_scores(variants)[0][0], n, len(variants), variants[phrase]


def phrase_cooccurrence():
    doc_freqs = Counter(phrase for phrases in _HELD.values() for phrase in phrases)
    pair_counts = Counter(
        pair for phrases in _HELD.values() for pair in combinations(sorted(phrases), 2)
    )
    return [
        (
            a,
            b,
            n,
            doc_freqs[a],
            doc_freqs[b],
            n * len(_HELD) / (doc_freqs[a] * doc_freqs[b]),
        )
        for (a, b), n in pair_counts.items()
    ]


def phrase_families():
    families = []
    for phrase, n in _PAIRS.items():
        words = set(phrase.split())
        if n >= 3 and all(20 * n >= _WORDS[word] for word in words):
            connected = [
                family for family in families if words & set(" ".join(family).split())
            ]
            families = [f for f in families if f not in connected] + [
                {phrase}.union(*connected)
            ]
    return [(phrase, _PAIRS[phrase], min(f), len(f)) for f in families for phrase in f]


def stop_rule_losses():
    for token, stop_word in (("er", "der"), ("ort", "dort")):
        counts = [tokens(text).count(token) for text in _CRAWL]
        yield token, stop_word, sum(counts), sum(map(bool, counts))


def keyword_score_summary():
    for name, texts in _GROUPS.items():
        match_counts, scores = zip(
            *(document_score(matches([t], [DOCUMENTS[1]], STOPS)) for t in texts)
        )
        yield name, len(texts), match_counts.count(0), fmean(scores), median(
            scores
        ), max(scores)


def background_rank_shift():
    general, topic = (
        sorted(_rank_scores(_scores(_LINES[name]))) for name in ("general", "topic_01")
    )
    for (doc_id, score, rank), (_, topic_score, topic_rank) in zip(general, topic):
        yield doc_id, score, topic_score, rank, topic_rank, rank - topic_rank


def weighted_score_sweep():
    for weights in ((1, 1), (1, 0), (0, 1), (1, 5), (1, 20)):
        ranked = _rank_scores(_scores(_LINES["general"], ScoringOptions(*weights)))
        yield from ((doc_id, *weights, *rest) for doc_id, *rest in ranked)


def explain_document_scores():
    for doc_id, text in DOCUMENTS.items():
        if matched := matches([text], _LINES["general"], STOPS):
            fg_counts, _, phraseness, informativeness, scores = zip(*matched.values())
            top_phrase = _rank_scores(dict(zip(matched, scores)))[0][0]
            yield doc_id, len(matched), fg_counts.count(0), fmean(phraseness), fmean(
                informativeness
            ), top_phrase
        else:
            yield doc_id, 0, 0, 0.0, 0.0, None


def evaluate_ranking():
    deciles = defaultdict(set)
    for doc_id, _, rank in _rank_scores(_scores([SAVED_TEXTS["baseline"]])):
        deciles[1 + 10 * (rank - 1) // len(DOCUMENTS)].add(doc_id)
    for decile, doc_ids in deciles.items():
        grades = [
            grade
            for doc_id, _, grade in set(RATINGS)
            if doc_id in doc_ids and grade is not None
        ]
        yield decile, len(doc_ids), len(grades), fmean(grades) if grades else None


def keyword_phrase_overlap():
    counts = {name: count(texts, STOPS)[1] for name, texts in _GROUPS.items()}
    for pair in combinations(sorted(counts), 2):
        a, b = map(counts.get, pair)
        yield *pair, len(a & b), sum(
            min(a[p] / a.total(), b[p] / b.total()) for p in a & b
        )


def segment_corpus_phrases():
    for doc_id, doc_tokens in zip(DOCUMENTS, map(tokens, _CRAWL)):
        bigrams = dict(enumerate(map(" ".join, pairwise(doc_tokens))))
        scores = {
            i: _phraseness(phrase)
            for i, phrase in bigrams.items()
            if _PAIRS[phrase] >= 5
        }
        merged = set()
        for i, score, _ in _rank_scores(scores):
            if score > 0 and not merged & {i - 1, i + 1}:
                merged.add(i)
        text = "".join(
            token + ("_" if i in merged else " ") for i, token in enumerate(doc_tokens)
        )
        yield doc_id, text.strip(), len(merged)


def summarize_documents():
    for doc_id, text in DOCUMENTS.items():
        scores = _score_foreground_phrases([text], _LINES["general"])
        raw_sentences = (
            (text or "").replace(". ", ".\n").replace("! ", "!\n").split("\n")
        )
        sentences = dict(enumerate(filter(None, map(str.strip, raw_sentences)), 1))
        sentence_bigrams = {
            pos: count([sentence], STOPS)[1] for pos, sentence in sentences.items()
        }
        sentence_scores = {
            pos: sum(map(scores.get, bigrams))
            for pos, bigrams in sentence_bigrams.items()
            if bigrams
        }
        yield from (
            (doc_id, pos, sentences[pos], *rest)
            for pos, *rest in _rank_scores(sentence_scores, 3)
        )
