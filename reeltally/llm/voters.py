"""Noisy labeling functions (voters) for toxicity. Each one either flags a text or abstains."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.terms import STEM_MARK, find_terms

# Common abusive terms in English, by category.
LEXICONS = {
    category: words.split()
    for category, words in {
        "stupidity": "cretin dimwit dumb fool halfwit idiot idiots imbecile moron morons stupid",
        "name_calling": "clown coward creep freak jerk loser losers lowlife scumbag weirdo",
        "contempt": "despicable disgusting pathetic repulsive revolting useless vile worthless",
        "dehumanizing": "filth garbage parasite parasites scum subhuman trash vermin",
        "profanity": "asshole bastard bitch bullshit dickhead fuck fucking shit",
    }.items()
}

# Regexes for personal attacks that single-word lookups cannot detect.
PATTERNS = {
    "belittling": r"you(?: are|'re) (?:such |just |nothing but )?(?:an? )?(?:disgrace|joke|waste)",
    "threat": r"(?:i will|i'll|gonna|going to) (?:beat|destroy|hurt|kill) you",
    "wishing_harm": r"drop dead|go to hell|hope you die|kill yourself",
    "silencing": r"nobody (?:likes|wants) you|shut (?:the \w+ )?up",
    "masked_abuse": r"f[*@#]+c?k|sh[*!1]t|b[*!1]tch|id[!1][o0]t|m[o0]r0n|stup[!1]d",
}

# Capped because a text's votes are packed into a bitmask, and every combination is counted.
MAX_VOTERS = 20

MINED_WORD_VOTERS = 4
MINED_STEM_VOTERS = 2


@dataclass(frozen=True)
class Voters:
    """Named term lexicons and case-insensitive regexes used as labeling functions."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def __post_init__(self) -> None:
        if len(self.names()) > MAX_VOTERS:
            raise ValueError(f"at most {MAX_VOTERS} voters are supported")

    def names(self) -> list[str]:
        """Return the voter names in bit order."""
        return [*self.lexicons, *self.patterns]

    def terms(self) -> list[str]:
        """Return the sorted, distinct terms of all lexicons."""
        return sorted({term for lexicon in self.lexicons.values() for term in lexicon})

    def with_mined(self, terms: Sequence[str]) -> Voters:
        """Return a copy with ``terms`` split across new voters so their agreement is measurable."""
        words = [term for term in terms if not term.endswith(STEM_MARK)]
        stems = [term for term in terms if term.endswith(STEM_MARK)]
        groups = [
            ("words", words, MINED_WORD_VOTERS),
            ("stems", stems, MINED_STEM_VOTERS),
        ]
        mined = {
            f"mined_{kind}_{part}": group_terms[part::num_voters]
            for kind, group_terms, num_voters in groups
            for part in range(min(num_voters, len(group_terms)))
        }
        return Voters({**self.lexicons, **mined}, self.patterns)

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with a bit set for each voter that flags it."""
        term_masks = dict.fromkeys(self.terms(), 0)
        for voter_idx, lexicon in enumerate(self.lexicons.values()):
            for term in lexicon:
                term_masks[term] |= 1 << voter_idx
        votes = np.zeros(len(texts), np.int64)
        text_idx, term, _ = find_terms(
            texts, pa.array(list(term_masks), pa.large_string())
        )
        np.bitwise_or.at(
            votes, text_idx, np.array(list(term_masks.values()), np.int64)[term]
        )
        for voter_idx, flagged in enumerate(
            self.pattern_hits(texts), len(self.lexicons)
        ):
            votes[flagged] |= 1 << voter_idx
        return pa.array(votes)

    def pattern_hits(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the indices of the matching texts for each pattern."""
        match_regex = partial(
            pc.match_substring_regex, texts.fill_null(""), ignore_case=True
        )
        return [np.flatnonzero(match_regex(regex)) for regex in self.patterns.values()]
