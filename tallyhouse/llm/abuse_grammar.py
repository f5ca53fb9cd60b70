"""A grammar for detecting abusive clauses, composed of five small finite-state transducers.

Words are first mapped to roles. The insult and threat transducers rewrite their matches as
``ABUSE``; the target, negation and reported-speech transducers add cues about the surrounding clause.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import ahocorasick
import regex

from tallyhouse.llm.transducers import Arc, Transducer

ROLES = "word insult violence intent target negation opinion speaker report quote pause abuse".split()
(
    WORD,
    INSULT,
    VIOLENCE,
    INTENT,
    TARGET,
    NEGATION,
    OPINION,
    SPEAKER,
    REPORT,
    QUOTE,
    PAUSE,
    ABUSE,
) = ROLES

# Lexicon for each role in English, German, French and Spanish.
ROLE_WORDS = {
    INSULT: """
        asshole bastard bitch cretin dumb dumbass fool idiot idiots imbecile jerk loser losers moron morons
        pathetic scum scumbag stupid worthless
        abschaum arschloch dummkopf trottel vollidiot
        abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil pendejo""",
    VIOLENCE: """
        beat choke destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        étrangler frapper tuer
        golpear matar matarte""",
    INTENT: "going gonna i'll shall we'll will  werde werden  allons vais  vamos voy",
    TARGET: "u you you're your yourself  dich dir du euch  te toi tu vous  eres ti tú usted",
    NEGATION: """
        aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie  jamais pas  jamás nunca""",
    OPINION: "call calling consider mean say saying think  creo digo pienso",
    SPEAKER: "i we  ich wir  j'ai",
    REPORT: """
        called claimed quoted reported said says shouted told wrote yelled
        nannte sagte schrieb  dit écrit traité  dijo escribió llamó""",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", ; but  aber sondern  mais  pero sino",
}

# Maximum number of words between a cue word and the abusive word it modifies.
SCOPE_WORDS = 3
_REST_OF_CLAUSE = -1

# A lexicon entry that ends with this wildcard is matched as a prefix.
SUFFIX_WILDCARD = "*"

WORD_PATTERN = r"[\p{L}\p{N}]+(?:'\p{L}+)?"

_TOKEN = regex.compile(rf'{WORD_PATTERN}|["“”„«»,;]')
_QUOTATION = regex.compile(r'["“”„«»][^"“”„«»\n]*+["“”„«»]')
_NEXT_SENTENCE_BOUNDARY = regex.compile(r"[.!?\n]|\Z")
_PREVIOUS_SENTENCE_BOUNDARY = regex.compile(r"(?r)[.!?\n]|\A")

Pattern = frozenset[str]


def _make_arc(next_state: object, output: str, cue: str | None = None) -> Arc:
    return Arc(next_state, output, frozenset([cue] if cue else []))


def _update_scope(left: int, role: str, opening_role: str) -> int:
    """Return the number of words left in a scope that starts at ``opening_role`` and is reset by a pause."""
    return (
        SCOPE_WORDS + 1
        if role == opening_role
        else 0 if role == PAUSE else max(left - 1, 0)
    )


def _insult_transition(has_insult: bool, role: str) -> Arc:
    if role == INSULT:
        return _make_arc(True, ABUSE, "several insults" if has_insult else "insult")
    return _make_arc(has_insult and role != PAUSE, role)


def _threat_transition(intent_left: int, role: str) -> Arc:
    if role == VIOLENCE:
        return _make_arc(0, ABUSE, "threat" if intent_left else "violence")
    return _make_arc(_update_scope(intent_left, role, INTENT), role)


def _target(state: tuple[int, bool], role: str) -> Arc:
    target_left, follows_abuse = state
    is_targeted = role == ABUSE and target_left or role == TARGET and follows_abuse
    return _make_arc(
        (_update_scope(target_left, role, TARGET), role == ABUSE),
        role,
        "targeted" if is_targeted else None,
    )


def _negation_transition(left: int, role: str) -> Arc:
    """Track negation scope. A negated opinion, as in "I don't think that", negates the rest of its clause."""
    is_clause_negated = (
        left and role == OPINION or left == _REST_OF_CLAUSE and role != PAUSE
    )
    next_state = (
        _REST_OF_CLAUSE if is_clause_negated else _update_scope(left, role, NEGATION)
    )
    return _make_arc(next_state, role, "negated" if role == ABUSE and left else None)


def _reported_speech_transition(state: tuple[bool, bool, bool], role: str) -> Arc:
    """Flag quoted or reported abuse. Abuse after "I said" is the speaker's own, not reported speech."""
    is_quoted, is_reported, follows_speaker = state
    is_next_reported = (
        role == REPORT and not follows_speaker or is_reported and role != PAUSE
    )
    next_state = (is_quoted != (role == QUOTE), is_next_reported, role == SPEAKER)
    return _make_arc(
        next_state,
        role,
        "reported" if role == ABUSE and (is_quoted or is_reported) else None,
    )


_CASCADE = (
    (False, _insult_transition),
    (0, _threat_transition),
    ((0, False), _target),
    (0, _negation_transition),
    ((False, False, False), _reported_speech_transition),
)


class AbuseGrammar:
    """The composed transducer and its lexicon.

    Args:
        insults: Lowercase words, or stems followed by ``*``, to add to the insults in ``ROLE_WORDS``.
    """

    def __init__(self, insults: Iterable[str] = ()):
        self._roles = {
            word: role for role, words in ROLE_WORDS.items() for word in words.split()
        }
        self._roles |= dict.fromkeys(insults, INSULT)
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in self._roles if entry.endswith(SUFFIX_WILDCARD)}
        )
        self._machine = reduce(
            Transducer.compose,
            (Transducer.explore(ROLES, *stage) for stage in _CASCADE),
        )
        self._triggers = ahocorasick.Automaton()
        for entry, role in self._roles.items():
            if role in (INSULT, VIOLENCE):
                self._triggers.add_word(entry.removesuffix(SUFFIX_WILDCARD), entry)
        self._triggers.make_automaton()

    def matches(self, text: str) -> Iterator[tuple[Pattern, str]]:
        """Yield the pattern (cues, abusive words and their stems) and text of each abusive clause."""
        for sentence in self._suspect_sentences(text.lower().replace("’", "'")):
            tokens = [*_TOKEN.findall(sentence), ","]
            cues, clause_start = set(), 0
            for pos, arc in enumerate(self._machine.run(map(self._role, tokens))):
                cues |= arc.cues
                if arc.output == ABUSE:
                    cues.update(
                        f"word:{entry}"
                        for entry in (tokens[pos], *self._stems(tokens[pos]))
                    )
                elif arc.output == PAUSE:
                    if cues:
                        yield frozenset(cues), " ".join(tokens[clause_start:pos])
                    cues, clause_start = set(), pos + 1

    def _role(self, token: str) -> str:
        return self._roles.get(token) or (INSULT if self._stems(token) else WORD)

    def _stems(self, token: str) -> list[str]:
        return [
            stem
            for length in self._stem_lengths
            if (stem := token[:length] + SUFFIX_WILDCARD) in self._roles
        ]

    def _suspect_sentences(self, text: str) -> Iterator[str]:
        """Yield sentences that contain an insult or violent verb as a substring. No other sentence can match.

        A sentence that starts inside a quotation gets an opening quote so its closing quote is not mistaken for one.
        """
        quote_spans = (match.span() for match in _QUOTATION.finditer(text))
        end = quote_start = quote_end = 0
        for pos, _ in self._triggers.iter(text):
            if pos >= end:
                start = _PREVIOUS_SENTENCE_BOUNDARY.search(text, 0, pos).end()
                end = _NEXT_SENTENCE_BOUNDARY.search(text, pos).end()
                while quote_end <= start:
                    quote_start, quote_end = next(quote_spans, (len(text), len(text)))
                yield ('"' if quote_start < start else "") + text[start:end]
