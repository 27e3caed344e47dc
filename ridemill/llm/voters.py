"""Cheap, noisy, overlapping labelling functions that vote on a text's toxicity or abstain."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridemill.llm import ragged
from ridemill.llm.words import LETTERS_AND_DIGITS, TokenizedTexts

# A stem is a word prefix followed by this marker. It matches the word's inflections and compounds.
STEM_MARKER = "*"
STEM_LENGTHS = (3, 4, 6)

# Latin-1, general and CJK punctuation blocks, which would otherwise be tokenised as part of words.
PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# Common abusive English terms by category. Other languages' terms are mined from labelled examples.
ABUSE_LEXICONS = {
    "insult": "clown cretin dumb fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "dehumanising": "filth garbage lowlife parasite scum scumbag subhuman trash vermin",
    "contempt": "despicable disgusting pathetic repulsive useless vile worthless",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucker fucking shit wanker",
}
COURTESY_LEXICON = "appreciate grateful kindly please sorry thank thanks welcome"

# Patterns for hostile phrases and writing styles, in RE2 syntax.
HOSTILE_PATTERNS = {
    "personal_attack": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|a complete|a total)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you)\b",
    "threat": r"(?i)\bi(?: will|'ll| am going to|'m gonna) (?:kill|hurt|beat|destroy) you\b",
    "hatred": r"(?i)\b(?:i|we) (?:hate|despise) (?:you|them)\b",
    "disguised_abuse": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|1d[i1][o0]t|m0r[o0]n|stup1d)",
    "shouting": r"(?:[A-Z]{2,}!+ ){2}[A-Z]{2,}!",
}


class Terms:
    """The terms in a batch of texts: lowercased words and their stems."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = TokenizedTexts(
            pc.replace_substring_regex(texts, PUNCTUATION_PATTERN, " "),
            LETTERS_AND_DIGITS,
        )
        token_ids, vocabulary = self.words.numbered()
        encoded = pc.utf8_lower(vocabulary).cast(pa.string()).dictionary_encode()
        self._word_numbers = encoded.indices.to_numpy()[token_ids]
        unique_words = encoded.dictionary
        self._forms = [unique_words]
        for length in STEM_LENGTHS:
            prefix = pc.utf8_slice_codeunits(unique_words, 0, length)
            stem = pc.binary_join_element_wise(prefix, STEM_MARKER, "")
            self._forms.append(
                pc.if_else(pc.less(pc.utf8_length(unique_words), length), None, stem)
            )

    def names(self) -> pa.Array:
        """Return the distinct words and stems."""
        return pa.concat_arrays(self._forms).unique().drop_null()

    def _positions(self, vocabulary: pa.Array) -> np.ndarray:
        """Return `vocabulary` indices of distinct words (row 0) and stems (later rows), or -1."""
        indices = pc.index_in(pa.concat_arrays(self._forms), vocabulary).fill_null(-1)
        return indices.to_numpy().reshape(len(self._forms), -1)

    def _hits(self, vocab_indices: np.ndarray) -> np.ndarray:
        return np.flatnonzero((vocab_indices >= 0).any(axis=0)[self._word_numbers])

    def count(self, lexicon: Collection[str]) -> np.ndarray:
        """Count the words in each text that match the lexicon, either exactly or by stem."""
        hits = self._hits(self._positions(pa.array(list(lexicon), pa.string())))
        return np.diff(np.searchsorted(hits, self.words.bounds))

    def present(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (text index, `vocabulary` index) pairs for the terms in each text.

        A stem is included only if at least two distinct words in the text share it. Otherwise it
        adds no information beyond the word itself.
        """
        vocab_indices = self._positions(vocabulary)
        hits = self._hits(vocab_indices)
        text_idx, word_idx = ragged.distinct_pairs(
            self.words.owner[hits], self._word_numbers[hits]
        )
        form_idx, pair_idx = np.nonzero(vocab_indices[:, word_idx] >= 0)
        packed_keys = (
            text_idx[pair_idx] << 32 | vocab_indices[form_idx, word_idx[pair_idx]]
        )
        stem_keys = np.sort(packed_keys[form_idx > 0])
        packed_keys = np.concatenate(
            [packed_keys[form_idx == 0], stem_keys[1:][stem_keys[1:] == stem_keys[:-1]]]
        )
        return ragged.distinct_pairs(packed_keys >> 32, packed_keys & 0xFFFFFFFF)


@dataclass(frozen=True)
class LexiconLabelingFunction:
    """Votes if lexicon matches reach both `min_hits` and the fraction `min_share` of all words."""

    name: str
    lexicon: frozenset[str]
    min_hits: int = 1
    min_share: float = 0.0
    votes_toxic: bool = True

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean per text: true to vote, false to abstain."""
        required_hits = np.maximum(self.min_hits, self.min_share * terms.words.per_text)
        return terms.count(self.lexicon) >= required_hits


@dataclass(frozen=True)
class RegexLabelingFunction:
    """Votes if a regular expression in RE2 syntax matches anywhere in a text."""

    name: str
    pattern: str
    votes_toxic: bool = True

    def fires(self, terms: Terms) -> np.ndarray:
        """Return a boolean per text: true to vote, false to abstain."""
        return pc.match_substring_regex(terms.texts, self.pattern).to_numpy(
            zero_copy_only=False
        )


LabelingFunction = LexiconLabelingFunction | RegexLabelingFunction


def get_abusive_terms(mined_terms: Collection[str]) -> frozenset[str]:
    """Return the union of all built-in abuse lexicons and `mined_terms`."""
    return frozenset(" ".join(ABUSE_LEXICONS.values()).split()).union(mined_terms)


def build_default_labeling_functions(
    mined_terms: Collection[str],
) -> list[LabelingFunction]:
    """Build a labelling function per lexicon and pattern, plus two for abuse count and density."""
    stems = frozenset(term for term in mined_terms if term.endswith(STEM_MARKER))
    return [
        *(
            LexiconLabelingFunction(category, frozenset(words.split()))
            for category, words in ABUSE_LEXICONS.items()
        ),
        LexiconLabelingFunction("mined_word", frozenset(mined_terms) - stems),
        LexiconLabelingFunction("mined_stem", stems),
        LexiconLabelingFunction(
            "repeated_abuse", get_abusive_terms(mined_terms), min_hits=2
        ),
        LexiconLabelingFunction(
            "dense_abuse", get_abusive_terms(mined_terms), min_share=0.005
        ),
        LexiconLabelingFunction(
            "courtesy", frozenset(COURTESY_LEXICON.split()), votes_toxic=False
        ),
        *(
            RegexLabelingFunction(name, pattern)
            for name, pattern in HOSTILE_PATTERNS.items()
        ),
    ]


def ballots(lfs: Sequence[LabelingFunction], texts: pa.Array) -> pa.Array:
    """Return a vote bitmask per text, with bit `i` set if labelling function `i` votes."""
    terms = Terms(texts)
    return pa.array(
        sum(lf.fires(terms).astype(np.int64) << i for i, lf in enumerate(lfs))
    )
