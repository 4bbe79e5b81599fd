"""Array expressions that are not built into Spark."""

from __future__ import annotations

from collections.abc import Callable

_MIN_BLOCK_SIZE = 32
_UNROLLED_STEPS = 3


def accumulate(array_sql: str, step_fn: Callable[[str, str], str]) -> str:
    """Build SQL for a prefix scan with an integer state starting at 0, like `itertools.accumulate`.

    `array_sql` references an array, and `step_fn` maps the SQL for a state and an element to the
    SQL for the next state. Spark's `aggregate` copies its accumulator at every step, so collecting
    all states in one array would take quadratic time. Instead, a first pass computes the state at
    the start of each small block, and a second computes the states within each block. Very short
    arrays use unrolled expressions and skip both passes.
    """
    size = f"size({array_sql})"
    block_size = f"greatest({_MIN_BLOCK_SIZE}, int(cbrt({size})))"
    indices = f"sequence(_block * {block_size}, least({size}, (_block + 1) * {block_size}) - 1)"
    element = f"{array_sql}[_index]"
    last_state = "element_at(_states, -1)"

    block_end_state = f"aggregate({indices}, {last_state}, (_state, _index) -> {step_fn('_state', element)})"
    block_start_states = f"""if({size} <= {block_size}, array(0), aggregate(
        sequence(0, int(({size} - 1) div {block_size}) - 1), array(0), (_states, _block) -> _states || array({block_end_state})
    ))"""
    block_states = f"""aggregate(
        {indices}, cast(array() AS array<int>),
        (_states, _index) -> _states || array({step_fn(f"if(size(_states) = 0, _start, {last_state})", element)})
    )"""
    states, cases = ["0"], ["WHEN 0 THEN array()"]
    for index in range(_UNROLLED_STEPS):
        states.append(step_fn(f"({states[-1]})", f"{array_sql}[{index}]"))
        cases.append(f"WHEN {index + 1} THEN array({', '.join(states[1:])})")
    blockwise_scan = (
        f"flatten(transform({block_start_states}, (_start, _block) -> {block_states}))"
    )
    return f"CASE {size} {' '.join(cases)} ELSE {blockwise_scan} END"
