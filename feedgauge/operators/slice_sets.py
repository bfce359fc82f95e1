"""Select the smallest set of candidate slices that explains each alert.

Slices may come from any combination of dimensions and may overlap, so a set is scored on the union of its cells.
This is a set cover problem. A beam search extends the best sets one slice at a time and stops at the first size that
meets the threshold. Each alert's cells are processed in one task; their count depends on dimensions, not traffic.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BEAM_WIDTH = 64
_PLACES = 9


def find_smallest_slice_sets(
    candidates: DataFrame, alert_keys: Sequence[str], min_explained: float
) -> DataFrame:
    """Return the selected ``candidates`` with their order in ``place`` and marginal contribution in ``explained``.

    Each candidate has a tie-breaking ``preference`` and a list of ``cells``. A cell holds its ``number``, the fraction
    of the metric change it ``explained``, the ``change`` in its traffic share, and that share ``pooled`` over both
    periods. Among sets of equal size, the one whose union has the largest standardized share change is selected.
    Alerts for which no set reaches ``min_explained`` produce no rows.
    """

    def select_slices(table: pa.Table) -> pa.Table:
        table = table.sort_by("preference")
        cell_lists = table["cells"].combine_chunks()
        cells = cell_lists.flatten()
        cell_ids = cells.field("number").to_numpy()
        measures = np.zeros((3, cell_ids.max() + 1))
        measures[:, cell_ids] = [
            cells.field(name).to_numpy() for name in ("explained", "change", "pooled")
        ]
        selected = _beam_search(
            cell_lists.value_parent_indices().to_numpy(),
            cell_ids,
            measures,
            min_explained,
        )
        return (
            table.take(pa.array(selected, pa.int64()))
            .drop_columns(["cells", "explained"])
            .append_column("explained", pa.array(selected.values(), pa.float64()))
            .append_column("place", pa.array(range(1, len(selected) + 1), pa.int32()))
        )

    output_template = candidates.drop("cells", "explained").withColumns(
        {"explained": F.lit(0.0), "place": F.lit(0)}
    )
    return candidates.groupBy(*alert_keys).applyInArrow(
        select_slices, output_template.schema.toNullable()
    )


def _beam_search(
    slice_ids: np.ndarray,
    cell_ids: np.ndarray,
    measures: np.ndarray,
    min_explained: float,
) -> dict[int, float]:
    """Return the best set's slices in order, with marginal gains. Slice ``slice_ids[i]`` contains ``cell_ids[i]``."""
    beam = [({}, np.zeros(measures.shape[1], bool))]
    while beam:
        covered = np.array([mask for _, mask in beam])
        gains = np.array(
            [
                [
                    np.bincount(slice_ids, (measure * ~mask)[cell_ids])
                    for mask in covered
                ]
                for measure in measures
            ]
        )
        explained, change, pooled = gains + (measures @ covered.T)[:, :, None]
        explained = explained.round(_PLACES)
        has_gain = gains[0].round(_PLACES) > 0
        meets_threshold = has_gain & (explained >= min_explained)
        standardized_change = (
            change / np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12))
        ).round(_PLACES)
        eligible, scores = (
            (meets_threshold, standardized_change)
            if meets_threshold.any()
            else (has_gain, explained)
        )

        next_beam = {}
        for parent, slice_id in np.argwhere(eligible)[
            np.argsort(-scores[eligible], kind="stable")
        ]:
            slices = {
                **beam[parent][0],
                int(slice_id): round(gains[0, parent, slice_id], _PLACES),
            }
            if meets_threshold.any():
                return slices
            mask = covered[parent].copy()
            mask[cell_ids[slice_ids == slice_id]] = True
            next_beam.setdefault(mask.tobytes(), (slices, mask))
            if len(next_beam) == _BEAM_WIDTH:
                break
        beam = list(next_beam.values())
    return {}
