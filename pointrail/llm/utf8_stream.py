"""Incremental UTF-8 decoding of arbitrarily split input, such as token bytes."""

from __future__ import annotations

(
    _READY,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# Well-formed UTF-8 as (state, min byte, max byte, next state): Unicode Standard, table 3-7.
_VALID_TRANSITIONS = (
    (_READY, 0x00, 0x7F, _READY),
    (_READY, 0xC2, 0xDF, _ONE_MORE),
    (_READY, 0xE0, 0xE0, _AFTER_E0),
    (_READY, 0xE1, 0xEC, _TWO_MORE),
    (_READY, 0xED, 0xED, _AFTER_ED),
    (_READY, 0xEE, 0xEF, _TWO_MORE),
    (_READY, 0xF0, 0xF0, _AFTER_F0),
    (_READY, 0xF1, 0xF3, _THREE_MORE),
    (_READY, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _READY),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
)
_NEXT_STATE = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _VALID_TRANSITIONS
    for byte in range(min_byte, max_byte + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8Stream:
    """Decoder that emits each character as soon as it is complete; invalid bytes become U+FFFD."""

    def __init__(self) -> None:
        self._unfinished = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any incomplete trailing bytes."""
        data = self._unfinished + chunk
        # A lead byte is never a continuation byte, so scanning the last three bytes gives the same
        # final state as scanning the whole input.
        state, n_pending = _READY, 0
        for byte in data[-_MAX_PENDING_BYTES:]:
            if (state, byte) not in _NEXT_STATE:
                state, n_pending = _READY, 0
            state = _NEXT_STATE.get((state, byte), _READY)
            n_pending = 0 if state == _READY else n_pending + 1
        n_complete = len(data) - n_pending
        self._unfinished = data[n_complete:]
        return data[:n_complete].decode("utf-8", "replace")

    def close(self) -> str:
        """End the stream, returning U+FFFD for a truncated character, otherwise an empty string."""
        pending, self._unfinished = self._unfinished, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
