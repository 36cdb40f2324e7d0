import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from spindlecast.llm import varints
from spindlecast.llm.words import lengths_to_offsets


@given(st.lists(st.lists(st.integers(0, 2**63 - 1), min_size=1).map(sorted)))
@settings(deadline=None, derandomize=True)
def test_pack_unpack_round_trip(lists):
    values = np.array(sum(lists, []), np.int64)
    offsets = lengths_to_offsets(list(map(len, lists)))
    for pack, unpack in (
        (varints.pack, varints.unpack),
        (varints.pack_ascending, varints.unpack_ascending),
    ):
        assert [array.tolist() for array in unpack(pack(values, offsets))] == [
            values.tolist(),
            offsets.tolist(),
        ]
