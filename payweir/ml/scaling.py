"""Feature scaling by median and interquartile range (IQR), robust to extreme fraud amounts."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payweir.primitives.quantiles import compute_exact_quantiles


class QuartileScalerModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces each input column with ``(value - median) / IQR``."""

    medians = Param(
        Params._dummy(), "medians", "median per column", TypeConverters.toListFloat
    )
    ranges = Param(
        Params._dummy(), "ranges", "divisor per column", TypeConverters.toListFloat
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def statistics(self) -> list[tuple[str, float, float]]:
        """Return the name, median and IQR of each input column."""
        medians = self.getOrDefault(self.medians)
        iqrs = self.getOrDefault(self.ranges)
        return list(zip(self.getInputCols(), medians, iqrs))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.expr(f"({name} - ({median!r}D)) / {iqr!r}D")
                for name, median, iqr in self.statistics()
            }
        )


class QuartileScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits exact medians and interquartile ranges, replacing an IQR of 0 with 1.

    MLlib's ``RobustScaler`` approximates the quartiles and zeroes any column whose IQR is 0,
    which would erase the sparse flags that are most predictive of fraud.
    """

    def __init__(self, inputCols: Sequence[str] = ()):
        super().__init__()
        self._set(inputCols=list(inputCols))

    def _fit(self, dataset: DataFrame) -> QuartileScalerModel:
        columns = self.getInputCols()
        quartiles_by_column = compute_exact_quantiles(
            dataset, columns, [0.25, 0.5, 0.75]
        )
        quartiles = [quartiles_by_column.get(name, (0.0, 0.0, 0.0)) for name in columns]
        return QuartileScalerModel(
            inputCols=columns,
            medians=[median for _, median, _ in quartiles],
            ranges=[q3 - q1 or 1.0 for q1, _, q3 in quartiles],
        )
