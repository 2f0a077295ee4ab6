"""Where a byte-pair tokenizer's split pattern ends its pieces, found without a regex.

The pattern cuts text into contractions (``'s 't 're 've 'm 'll 'd``), runs of letters, of
numbers and of other symbols, each with the space before it, and runs of white space that
leave their last character to what follows. A small state machine over classes of code
points takes the same decisions. What a code point does to the machine is a function from
states to states; such functions compose associatively, and all compositions together are
few. So a scan over function numbers with a table of compositions gives the state before
every code point of a whole batch of texts in a few array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import tiktoken

LETTER, NUMBER, SPACE, OTHER = range(4)
# Symbols the machine reads. SPACE_RUN: white space that stays in its run; LAST_BLANK and
# LAST_SPACE: the last of a run before other text, a blank (U+0020) or not; QUOTE_1 and
# QUOTE_2: an apostrophe that a contraction of one or two letters follows.
(IS_LETTER, IS_NUMBER, IS_OTHER, SPACE_RUN, LAST_BLANK, LAST_SPACE, QUOTE_1, QUOTE_2,
 NEW_TEXT) = range(9)
# States after a symbol: a piece is over, a run is open, a blank waits for its word, or one
# or two letters of a contraction are still to come.
OVER, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, ONE_LEFT, TWO_LEFT = range(8)

# symbol -> state it opens when a new piece begins with it
OPENS = {IS_LETTER: LETTERS, IS_NUMBER: NUMBERS, IS_OTHER: OTHERS, SPACE_RUN: SPACES,
         LAST_BLANK: BLANK, LAST_SPACE: OVER, QUOTE_1: ONE_LEFT, QUOTE_2: TWO_LEFT,
         NEW_TEXT: OVER}
# (state, symbol) -> next state where the piece goes on
GOES_ON = {
    (LETTERS, IS_LETTER): LETTERS, (NUMBERS, IS_NUMBER): NUMBERS, (SPACES, SPACE_RUN): SPACES,
    (BLANK, IS_LETTER): LETTERS, (BLANK, IS_NUMBER): NUMBERS,
    (ONE_LEFT, IS_LETTER): OVER, (TWO_LEFT, IS_LETTER): ONE_LEFT,
    **{(state, symbol): OTHERS for state in (OTHERS, BLANK)
       for symbol in (IS_OTHER, QUOTE_1, QUOTE_2)},
}


class Machine(NamedTuple):
    compose: np.ndarray  # function number x function number -> number of "first, then second"
    first_state: np.ndarray  # function number -> state it leads to from OVER
    begins: np.ndarray  # state x symbol -> does a new piece begin here?


def _machine() -> Machine:
    """Close the symbols' functions under composition; a function is a tuple of states."""
    states = range(8)
    functions = [tuple(GOES_ON.get((s, symbol), OPENS[symbol]) for s in states)
                 for symbol in range(9)]
    # Two symbols may act alike, so each of the nine keeps its own number.
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    done = 0
    while done < len(functions):
        for symbol in range(9):
            f = tuple(functions[symbol][s] for s in functions[done])
            if f not in number:
                number[f] = len(functions)
                functions.append(f)
        done += 1
    table = np.array(functions)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions]
                        for f in functions], np.uint8 if len(functions) < 256 else np.uint16)
    begins = np.array([[(s, symbol) not in GOES_ON for symbol in range(9)] for s in states])
    return Machine(compose, table[:, OVER].astype(np.uint8), begins)


MACHINE = _machine()


def prefix_compose(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Composition of all functions up to and including each place."""
    if len(functions) < 2:
        return functions
    out = np.empty_like(functions)
    even, odd = functions[0::2], functions[1::2]
    pairs = prefix_compose(compose[even[:len(odd)], odd], compose)
    out[1::2] = pairs
    out[0] = functions[0]
    out[2::2] = compose[pairs[:len(even) - 1], even[1:]]
    return out


def class_ranges() -> tuple[np.ndarray, np.ndarray]:
    """Class of every code point as (first code points, classes) of runs.

    The tokenizer library's own notion of letters, numbers and white space counts, so it is
    asked: a tokenizer that splits on one class and knows single bytes returns just that
    class out of a text holding every code point.
    """
    everything = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    text = everything.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", SPACE)):
        library = tiktoken.Encoding("class", pat_str=pattern, special_tokens={},
                                    mergeable_ranks={bytes([b]): b for b in range(256)})
        members = bytes(library.encode_ordinary(text)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), "<u4")] = kind
    first = np.flatnonzero(np.r_[True, classes[1:] != classes[:-1]])
    return first.astype(np.uint32), classes[first]


def class_table(ranges: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    first, classes = ranges
    return np.repeat(classes, np.diff(np.r_[first, 0x110000]))


def piece_starts(points: np.ndarray, text_starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Places in ``points`` where a piece begins.

    ``points`` holds the code points of all texts, each text preceded by one zero at the
    places ``text_starts``; those places are returned too, as they end the text before.
    """
    kinds = classes[points]
    kinds[text_starts] = OTHER
    symbols = np.array([IS_LETTER, IS_NUMBER, SPACE_RUN, IS_OTHER], np.uint8)[kinds]

    # White space is the last of its run if other text follows in the same document.
    followed = np.zeros(len(points), bool)
    followed[:-1] = kinds[1:] != SPACE
    followed[text_starts[1:] - 1] = False
    followed[-1] = False
    last = np.flatnonzero((kinds == SPACE) & followed)
    symbols[last] = np.where(points[last] == 0x20, LAST_BLANK, LAST_SPACE)

    quotes = np.flatnonzero(points == ord("'"))
    padded = np.r_[points, np.zeros(2, points.dtype)]
    one, two = padded[quotes + 1], padded[quotes + 2]
    single, double = np.zeros(len(quotes), bool), np.zeros(len(quotes), bool)
    for letter in "stmd":
        single |= one == ord(letter)
    for a, b in ("re", "ve", "ll"):
        double |= (one == ord(a)) & (two == ord(b))
    symbols[quotes[single]] = QUOTE_1
    symbols[quotes[double]] = QUOTE_2
    symbols[text_starts] = NEW_TEXT

    m = MACHINE
    after = m.first_state[prefix_compose(symbols.astype(m.compose.dtype), m.compose)]
    before = np.r_[np.uint8(OVER), after[:-1]]
    return np.flatnonzero(m.begins[before, symbols])
