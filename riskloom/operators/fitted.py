"""Base class for transformers that are fitted on one DataFrame and applied to others."""

from pyspark.ml import Transformer


class FittedStep(Transformer):
    """Allows a dataclass of fitted parameters to be used as a Spark ML ``PipelineModel`` stage."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)
