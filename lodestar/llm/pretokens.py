"""Split text into the pieces that byte-level BPE merges separately, without a regular expression.

The split rule of byte-level BPE vocabularies is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

A small automaton states it: every code point is a symbol (letter, digit, other sign,
white space, ...), and every symbol is a function from the state before it to the state
after it. Functions compose associatively, so the states of a whole buffer come from a
blocked scan over composed functions instead of a loop over characters.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

LETTER, DIGIT, OTHER, SPACE, JOINED, LAST, SHORT, LONG = range(8)
"""Symbols: the three kinds of runs; white space; a blank that opens the next run; the last
white-space character before a run that is no blank; an apostrophe before s, t, m, d; one before re, ve, ll."""

IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_BLANK, IN_SPACE, ONE_MORE, TWO_MORE, CLOSED = range(8)
"""States after a character."""

FIRST = 8
"""Added to the symbol of a text's first character: it always opens a piece."""

BLOCK = 64


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a piece starts at it."""
    if symbol >= FIRST:
        return _step(CLOSED, symbol - FIRST)
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return CLOSED, False
    if symbol in (SHORT, LONG):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol == SPACE:
        return IN_SPACE, state != IN_SPACE
    if symbol == JOINED:
        return AFTER_BLANK, True
    if symbol == LAST:
        return CLOSED, True
    return symbol, state not in (symbol, AFTER_BLANK)


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function id of each symbol, composition by (function, symbol), states reached by a function, starts by (state, symbol)."""
    symbols = range(2 * FIRST)
    functions = [tuple(range(8))]
    ids = {functions[0]: 0}

    def number(f: tuple[int, ...]) -> int:
        if f not in ids:
            ids[f] = len(functions)
            functions.append(f)
        return ids[f]

    of_symbol = [number(tuple(_step(s, x)[0] for s in range(8))) for x in symbols]
    done = 0
    while done < len(functions):
        for x in of_symbol:
            number(tuple(functions[x][s] for s in functions[done]))
        done += 1
    n = len(functions)
    compose = np.zeros((n, len(symbols)), dtype=np.uint16)
    for f in range(n):
        compose[f] = [ids[tuple(functions[x][s] for s in functions[f])] for x in of_symbol]
    starts = np.array([[_step(s, x)[1] for x in symbols] for s in range(8)])
    return np.array(of_symbol, dtype=np.uint16), compose.ravel(), np.array(functions, dtype=np.uint8), starts.ravel()


@cache
def _classes() -> np.ndarray:
    """LETTER, DIGIT, SPACE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        dtype=np.uint8, count=sys.maxunicode + 1)
    table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    return table


def _symbols(points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Symbol of every code point; `firsts` are the positions where texts begin."""
    symbols = _classes()[points]
    n = len(points)
    new_text = np.zeros(n + 1, dtype=bool)
    new_text[firsts] = True
    new_text[n] = True
    space = symbols == SPACE
    before_run = space.copy()
    before_run[:-1] &= ~space[1:] & ~new_text[1:-1]
    before_run[-1:] = False
    at = np.flatnonzero(before_run)
    symbols[at] = np.where(points[at] == 0x20, JOINED, LAST)
    at = np.flatnonzero(points == 0x27)
    one, two = np.minimum(at + 1, n), np.minimum(at + 2, n)
    a = np.where(new_text[one], 0, points[np.minimum(one, n - 1)])
    b = np.where(new_text[one] | new_text[two], 0, points[np.minimum(two, n - 1)])
    short = np.isin(a, [ord(c) for c in "stmd"])
    long = ((b == ord("e")) & ((a == ord("r")) | (a == ord("v")))) | ((a == ord("l")) & (b == ord("l")))
    symbols[at[short]] = SHORT
    symbols[at[long]] = LONG
    symbols[firsts[firsts < n]] += FIRST
    return symbols


def _states_before(symbols: np.ndarray) -> np.ndarray:
    """State before every symbol, by a blocked scan over composed transition functions."""
    of_symbol, compose, reached, _ = _automaton()
    n = len(symbols)
    rows = -(-n // BLOCK)
    steps = np.full(rows * BLOCK, SPACE, dtype=np.uint16)
    steps[:n] = symbols
    steps = np.ascontiguousarray(steps.reshape(rows, BLOCK).T)
    composed = np.empty_like(steps)
    composed[0] = of_symbol[steps[0]]
    for j in range(1, BLOCK):  # functions from each block's start to each of its symbols
        composed[j] = compose.take(composed[j - 1] * np.uint16(2 * FIRST) + steps[j])
    blocks = reached[composed[-1]]  # as tables of states, which compose by a gather
    reach = 1
    while reach < rows:  # from the buffer's start to each block's end, doubling the reach
        blocks[reach:] = np.take_along_axis(blocks[reach:], blocks[:-reach], axis=1)
        reach *= 2
    entry = np.empty(rows, dtype=np.uint16)
    entry[0] = CLOSED
    entry[1:] = blocks[:-1, CLOSED]
    before = np.empty((BLOCK, rows), dtype=np.uint8)
    before[0] = entry
    before[1:] = reached.ravel().take(composed[:-1] * np.uint16(8) + entry)
    return before.T.reshape(-1)[:n]


def piece_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all pieces of the texts in a UTF-8 buffer, and each text's first piece."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    ascii_only = len(points) == len(data)
    lead = None if ascii_only else np.flatnonzero((data & 0xC0) != 0x80)
    bounds = np.unique(offsets[:-1])
    bounds = bounds[bounds < len(data)]
    firsts = bounds if ascii_only else np.searchsorted(lead, bounds)
    symbols = _symbols(points, firsts)
    starts = np.flatnonzero(_automaton()[3].take(_states_before(symbols) * np.uint8(2 * FIRST) + symbols))
    starts = starts if ascii_only else lead[starts]
    return starts, np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)
