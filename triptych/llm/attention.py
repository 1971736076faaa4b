"""A small causal self-attention model over classes of subword ids, in numpy.

Each position sees itself and the tokens before it in a window; windows overlap by half,
and a token is scored in the one window where it stands in the second half. Positions of
many texts are computed at once, with masks between texts.
"""

from __future__ import annotations

import numpy as np

#: Tokens scored in a window; as many before them are context.
STRIDE = 16
#: Width of queries, keys and values.
WIDTH = 16
#: Rows of ``STRIDE`` positions that are computed at once.
BLOCK = 64
#: Rows whose tokens are scored together.
SCORED_ROWS = 512
#: Groups of classes, and classes in each; class ``c`` is in group ``c % GROUPS``.
GROUPS = 32

_CAUSAL = np.where(np.arange(2 * STRIDE)[None] <= np.arange(STRIDE)[:, None] + STRIDE, 0, -1e4).astype(np.float32)


def start() -> dict[str, np.ndarray]:
    """Untrained parameters; the last row of the tables stands for padding."""
    draw = np.random.Generator(np.random.PCG64(1))
    table = lambda: (draw.standard_normal((GROUPS * GROUPS + 1, WIDTH)) * 0.3).astype(np.float32)
    return {"query": table(), "key": table(), "value": table(), "group": np.zeros((WIDTH, GROUPS), np.float32),
            "member": np.zeros((GROUPS, WIDTH, GROUPS), np.float32), "place": np.zeros((STRIDE, 2 * STRIDE), np.float32)}


def follow(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Log probabilities of groups and of members after each class (and padding), from counts of classes that follow each other."""
    split = np.vstack([counts, counts.sum(0)]).reshape(-1, GROUPS, GROUPS)  # after, member, group
    group = split.sum(1)
    return {"group_after": np.log(group / group.sum(1, keepdims=True)).astype(np.float32),
            "member_after": np.ascontiguousarray(np.log(split / group[:, None]).transpose(0, 2, 1)).astype(np.float32)}


def windows(classes: np.ndarray, ends: np.ndarray, end: int, pad: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay texts out in rows of ``STRIDE`` inputs, each text starting on a new row.

    ``ends`` are the texts' ends in ``classes``. Returns the inputs, the context before
    each row, and for each token the place that predicts it.
    """
    sizes = np.diff(np.r_[0, ends])
    rows = -(-sizes // STRIDE)
    first_row = np.cumsum(rows) - rows
    place = np.repeat(first_row * STRIDE - (ends - sizes), sizes) + np.arange(len(classes))
    inputs = np.full(int(rows.sum()) * STRIDE, pad, np.int32)
    before = np.r_[end, classes[:-1]] if len(classes) else classes
    before[(ends - sizes)[sizes > 0]] = end
    inputs[place] = before
    inputs = inputs.reshape(-1, STRIDE)
    context = np.roll(inputs, 1, axis=0)
    context[first_row[rows > 0]] = pad
    return inputs, context, place


def _weights(model: dict[str, np.ndarray], q: np.ndarray, k: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """What each position takes from those it sees, before division by the sum."""
    scores = q @ np.ascontiguousarray(k.transpose(0, 2, 1))
    scores += model["place"] + _CAUSAL
    row, column = np.nonzero(seen == len(model["query"]) - 1)
    scores[row, :, column] -= np.float32(1e4)
    np.minimum(scores, 60, out=scores)
    return np.exp(scores, out=scores)


def _by_group(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The places of real targets in order of their group, their groups, their places in them, and where each group begins (and the end)."""
    real = np.flatnonzero(targets >= 0)
    wanted = targets[real]
    groups = (wanted % GROUPS).astype(np.int8)
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    return real[order], groups.astype(np.intp), wanted[order] // GROUPS, np.searchsorted(groups, np.arange(GROUPS + 1))


def _logits(model: dict[str, np.ndarray], h: np.ndarray, before: np.ndarray, groups: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unscaled log probabilities of all groups, and of the members of each row's own group; rows are in order of group."""
    group = h @ model["group"]
    group += model["group_after"].take(before, 0)
    member = model["member_after"].reshape(-1, GROUPS).take(before * GROUPS + groups, 0)
    for g, (a, z) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
        if a < z:
            member[a:z] += h[a:z] @ model["member"][g]
    return group, member


def log_probabilities(model: dict[str, np.ndarray], inputs: np.ndarray, context: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Natural log probability of ``targets``, of the shape of ``inputs``; negative targets give 0."""
    value = np.concatenate([model["value"], np.ones((len(model["value"]), 1), np.float32)], 1)  # the last column gives the sum
    out, ones = np.zeros(inputs.shape, np.float32), np.ones(GROUPS, np.float32)
    for at in range(0, len(inputs), SCORED_ROWS):
        own = inputs[at:at + SCORED_ROWS].astype(np.intp)
        seen = np.concatenate([context[at:at + SCORED_ROWS], own], 1)
        taken = (_weights(model, model["query"].take(own, 0), model["key"].take(seen, 0), seen) @ value.take(seen, 0)).reshape(-1, WIDTH + 1)
        places, groups, members, begins = _by_group(targets[at:at + SCORED_ROWS].reshape(-1))
        taken, row = taken.take(places, 0), np.arange(len(places))
        group, member = _logits(model, taken[:, :-1] / taken[:, -1:], own.reshape(-1).take(places), groups, begins)
        found = group[row, groups] + member[row, members]
        found -= np.log(np.exp(group, out=group) @ ones) + np.log(np.exp(member, out=member) @ ones)
        out[at:at + SCORED_ROWS].reshape(-1)[places] = found
    return out


#: What training changes; the counted tables stay.
TRAINED = ("query", "key", "value", "group", "member", "place")


def train(model: dict[str, np.ndarray], inputs: np.ndarray, context: np.ndarray, targets: np.ndarray, rate: float) -> np.ndarray:
    """One pass of Adam over the rows, in place.

    Returns the natural log probability that each target had just before the model learnt from it.
    """
    first, second = ({n: np.zeros_like(model[n]) for n in TRAINED} for _ in range(2))
    size, out = len(model["query"]), np.zeros(targets.shape, np.float32)
    order = np.random.Generator(np.random.PCG64(2)).permutation(len(inputs))
    ones = np.ones(GROUPS, np.float32)

    def softmax(x: np.ndarray) -> np.ndarray:
        np.exp(np.minimum(np.maximum(x, -60, out=x), 60, out=x), out=x)
        x /= (x @ ones)[:, None]
        return x

    def tables(ids: np.ndarray, grad: np.ndarray) -> np.ndarray:
        """Sums of the gradient's rows by id."""
        ids = ids.reshape(-1).astype(np.int16)
        order = np.argsort(ids, kind="stable")
        ids = ids[order]
        begins = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
        sums = np.zeros((size, grad.shape[-1]), np.float32)
        # two columns are added at once as the parts of a complex number
        pairs = grad.reshape(-1, grad.shape[-1]).take(order, 0).view(np.complex64)
        sums[ids[begins]] = np.add.reduceat(pairs, begins, 0).view(np.float32)
        return sums

    for step, at in enumerate(range(0, len(order), 4 * BLOCK), 1):
        rows = order[at:at + 4 * BLOCK]
        own, wanted = inputs[rows].astype(np.intp), targets[rows].reshape(-1)
        seen = np.concatenate([context[rows], own], 1)
        q, k, v = model["query"].take(own, 0), model["key"].take(seen, 0), model["value"].take(seen, 0)
        weight = _weights(model, q, k, seen)
        weight /= weight @ np.ones((2 * STRIDE, 1), np.float32)
        places, groups, members, begins = _by_group(wanted)
        mixed = weight @ v
        h, row = mixed.reshape(-1, WIDTH).take(places, 0), np.arange(len(places))
        p, m = map(softmax, _logits(model, h, own.reshape(-1).take(places), groups, begins))
        before_learning, share = np.zeros(len(wanted), np.float32), np.float32(1 / max(1, len(places)))
        before_learning[places] = np.log(p[row, groups] + 1e-30) + np.log(m[row, members] + 1e-30)
        out[rows] = before_learning.reshape(own.shape)
        p *= share
        m *= share
        p[row, groups] -= share
        m[row, members] -= share
        grads, dreal = {"group": h.T @ p, "member": np.zeros_like(model["member"])}, p @ model["group"].T
        for g, (a, z) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)):
            if a < z:
                grads["member"][g] = h[a:z].T @ m[a:z]
                dreal[a:z] += m[a:z] @ model["member"][g].T
        dh = np.zeros((len(wanted), WIDTH), np.float32)
        dh[places] = dreal
        dh = dh.reshape(*own.shape, WIDTH)
        dw = dh @ np.ascontiguousarray(v.transpose(0, 2, 1))
        dw -= (dh * mixed) @ np.ones((WIDTH, 1), np.float32)  # the same as the sum of dw * weight
        ds = np.multiply(weight, dw, out=dw)
        both = tables(seen, np.concatenate([ds.transpose(0, 2, 1) @ q, weight.transpose(0, 2, 1) @ dh], 2))
        grads |= {"query": tables(own, ds @ k), "key": both[:, :WIDTH], "value": both[:, WIDTH:], "place": ds.sum(0)}
        for n, g in grads.items():
            first[n] *= 0.9
            first[n] += 0.1 * g
            second[n] *= 0.99
            second[n] += 0.01 * (g * g)
            scale = np.sqrt(second[n])
            scale *= 1 / np.sqrt(1 - 0.99**step)
            scale += 1e-8
            np.divide(first[n], scale, out=scale)
            scale *= rate / (1 - 0.9**step)
            model[n] -= scale
    return out
