"""A grammar for detecting abusive clauses, composed from five weighted finite-state transducers over word classes.

The negation and reported-speech transducers run first and neutralize abusive words in their scope. The insult and
threat transducers then tag the remaining ones, and the target transducer adds weight when they are directed at a
person. A clause of weight w is toxic with probability 1 - exp(-w).
"""

from enum import IntEnum
from functools import reduce

from hireloom.llm.transducers import Arc, Transducer

Tag = IntEnum(
    "Tag",
    "WORD INSULT HARM INTENT PERSON SPEAKER NEGATOR REPORT QUOTE PAUSE END BREAK ABUSE THREAT",
    start=0,
)

# English lexicon for each class. Words are split on apostrophes, so "isn't" ends in 't' and "I'll" in 'll'.
WORD_CLASSES = {
    Tag.INSULT: """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile jackass jerk
        loser losers lowlife moron moronic morons scum scumbag stupid""",
    Tag.HARM: "beat burn choke destroy hang hurt kill murder punch shoot slap stab strangle torture",
    Tag.INTENT: "going gonna ll shall should wanna want will",
    Tag.PERSON: "he her him she them they u you your yourself yourselves",
    Tag.SPEAKER: "i we",
    Tag.NEGATOR: "cannot hardly neither never no nobody nor not t",
    Tag.REPORT: "accused alleged called claimed claims quoted reported said says shouted told writes wrote yelled",
    Tag.QUOTE: '"',
    Tag.PAUSE: ", but",
    Tag.END: ".",
    Tag.BREAK: "/",
}

# Number of tokens in the scope of a negator, an intent word or a target.
_SCOPE_TOKENS = 4
_NEGATED, _REPORTED = 0.005, 0.02
_INSULT, _PILED_INSULT = 0.7, 1.0
_INTENDED_HARM_WEIGHT = 0.02
# Extra weight for targeted abuse, keyed by (earlier tag, current tag).
_TARGETED_WEIGHTS = {
    (Tag.PERSON, Tag.ABUSE): 1.5,
    (Tag.ABUSE, Tag.PERSON): 1.5,
    (Tag.HARM, Tag.PERSON): 0.5,
    (Tag.THREAT, Tag.PERSON): 2.5,
}
_ABUSIVE_TAGS = (Tag.INSULT, Tag.HARM)


def _negation_transition(reach: int, tag: Tag) -> Arc:
    """Neutralize abusive words in a negator's scope, which ends early at a pause or a first-person pronoun."""
    if tag == Tag.NEGATOR:
        return Arc(_SCOPE_TOKENS, Tag.WORD)
    if reach and tag in _ABUSIVE_TAGS:
        return Arc(reach, Tag.WORD, _NEGATED)
    return Arc(0 if tag in (Tag.PAUSE, Tag.SPEAKER) else max(reach - 1, 0), tag)


def _reported_speech_transition(voice: str, tag: Tag) -> Arc:
    """Neutralize abusive words in quoted or reported speech. First-person reports ("I said") still count as abuse."""
    if voice == "speaker":
        return (
            Arc("own", Tag.WORD)
            if tag == Tag.REPORT
            else _reported_speech_transition("own", tag)
        )
    if voice == "own" and tag == Tag.SPEAKER:
        return Arc("speaker", tag)
    if tag == Tag.QUOTE:
        return Arc("own" if voice == "quoted" else "quoted", Tag.WORD)
    if voice != "quoted" and tag in (Tag.REPORT, Tag.PAUSE):
        return Arc("reported" if tag == Tag.REPORT else "own", Tag.WORD)
    if voice != "own" and tag in _ABUSIVE_TAGS:
        return Arc(voice, Tag.WORD, _REPORTED)
    return Arc(voice, tag)


def _insult_transition(after_insult: bool, tag: Tag) -> Arc:
    if tag == Tag.INSULT:
        return Arc(True, Tag.ABUSE, _PILED_INSULT if after_insult else _INSULT)
    return Arc(False, tag)


def _threat_transition(reach: int, tag: Tag) -> Arc:
    if tag == Tag.INTENT:
        return Arc(_SCOPE_TOKENS, Tag.WORD)
    if reach and tag == Tag.HARM:
        return Arc(0, Tag.THREAT, _INTENDED_HARM_WEIGHT)
    return Arc(max(reach - 1, 0), tag)


def _target_transition(state: tuple[Tag, int], tag: Tag) -> Arc:
    """Add weight for abuse with a person on either side, and for harm or a threat with a person as its object."""
    last_tag, reach = state
    if tag in (Tag.PERSON, Tag.ABUSE, Tag.HARM, Tag.THREAT):
        return Arc(
            (tag, _SCOPE_TOKENS if tag in (Tag.PERSON, Tag.ABUSE) else 1),
            tag,
            _TARGETED_WEIGHTS.get((last_tag, tag), 0.0),
        )
    return Arc((last_tag, reach - 1) if reach > 1 else (Tag.WORD, 0), tag)


def build_abuse_grammar() -> Transducer:
    """Compose the negation, reported-speech, insult, threat and target transducers."""
    stages = (
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        (False, _insult_transition),
        (0, _threat_transition),
        ((Tag.WORD, 0), _target_transition),
    )
    return reduce(
        Transducer.compose,
        (
            Transducer.of(start_state, transition, Tag)
            for start_state, transition in stages
        ),
    )
