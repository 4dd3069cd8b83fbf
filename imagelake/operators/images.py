"""Image operators over a content column: decode, gray, resize, normalise.

Each step is its own operator so it can be inspected and tested, and
``preprocess`` fuses all of them into one Arrow UDF so the pipeline crosses
into Python once per batch. Files that cannot be decoded keep their row:
``decode_ok`` is false and the fused step gives an all-zero image.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.stat import Summarizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imagelake.functions import udfs

# Relative rank accuracy of approximate percentiles: 1 / 10,000 of the rows.
PERCENTILE_ACCURACY = 10_000


def decode(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``decode_ok, height, width, n_channels, data`` (rows top-down, B, G, R, A)."""
    decoded = udfs.decode_image_udf(F.col(content_col))
    return df.withColumn("_img", decoded).select(
        *[c for c in df.columns], *[F.col(f"_img.{f}").alias(f) for f in udfs.DECODED_TYPE.fieldNames()]
    )


def grayscale(decoded: DataFrame) -> DataFrame:
    """Add ``gray`` bytes (one 8-bit channel); nulls for undecodable rows."""
    g = udfs.grayscale_udf(F.col("height"), F.col("width"), F.col("n_channels"), F.col("data"))
    return decoded.withColumn("_g", g).withColumn("gray", F.col("_g.gray")).drop("_g")


def resize(gray: DataFrame, height: int = udfs.SIDE, width: int = udfs.SIDE) -> DataFrame:
    """Add ``pixels``: the gray image stretched to ``height x width`` bytes."""
    fn = udfs.resize_gray_udf if (height, width) == (udfs.SIDE, udfs.SIDE) else udfs.resize_udf_for(height, width)
    return gray.withColumn("pixels", fn(F.col("height"), F.col("width"), F.col("gray")))


def normalize(resized: DataFrame, pixels_col: str = "pixels", out_col: str = "image_array") -> DataFrame:
    """Add the pixels divided by 255 as float32, flattened row by row."""
    return resized.withColumn(out_col, udfs.normalize_udf(F.col(pixels_col)))


def preprocess(df: DataFrame, content_col: str = "content", out_col: str = "image_array",
               keep_flag: bool = False, height: int = udfs.SIDE, width: int = udfs.SIDE) -> DataFrame:
    """Replace the content bytes with the preprocessed pixel array (one Python stage).

    Undecodable, empty or null content gives ``height * width`` zeros; with
    ``keep_flag`` the row also carries ``decode_ok``.
    """
    fn = udfs.preprocess_udf if (height, width) == (udfs.SIDE, udfs.SIDE) else udfs.preprocess_udf_for(height, width)
    out = df.withColumn("_pp", fn(F.col(content_col)))
    cols = [c for c in df.columns if c != content_col]
    extra = [F.col("_pp.decode_ok").alias("decode_ok")] if keep_flag else []
    return out.select(*cols, F.col("_pp.image_array").alias(out_col), *extra)


class ImagePreprocessor(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: encoded image bytes to a flat gray pixel array.

    Saved and loaded with the rest of a ``PipelineModel``, so a reloaded
    model scores raw files exactly as it did when it was trained.
    """

    height = Param(Params._dummy(), "height", "output height in pixels", typeConverter=TypeConverters.toInt)
    width = Param(Params._dummy(), "width", "output width in pixels", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "content", outputCol: str = "image_array", height: int = udfs.SIDE,
                 width: int = udfs.SIDE):
        super().__init__()
        self._setDefault(inputCol="content", outputCol="image_array", height=udfs.SIDE, width=udfs.SIDE)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return preprocess(dataset, self.getInputCol(), self.getOutputCol(),
                          height=self.getOrDefault(self.height), width=self.getOrDefault(self.width))


class PicturePreprocessor(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: pictures decoded by Spark's image source to flat gray pixel arrays, all zero if invalid."""

    @keyword_only
    def __init__(self, inputCol: str = "image", outputCol: str = "image_array"):
        super().__init__()
        self._setDefault(inputCol="image", outputCol="image_array")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        image = F.col(self.getInputCol())
        data = F.when((image.height > 0) & (image.width > 0), image.data)
        gray = dataset.withColumn("_g", udfs.grayscale_udf(image.height, image.width, image.nChannels, data))
        pixels = udfs.normalize_udf(udfs.resize_gray_udf("_g.height", "_g.width", "_g.gray"))
        zeros = F.array_repeat(F.lit(0.0).cast("float"), udfs.N_PIXELS)
        return gray.withColumn(self.getOutputCol(), F.coalesce(pixels, zeros)).drop("_g")


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: numeric array column to a dense ML vector (JVM-side)."""

    @keyword_only
    def __init__(self, inputCol: str = "image_array", outputCol: str = "features"):
        super().__init__()
        self._setDefault(inputCol="image_array", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))


def dimension_profile(probed: DataFrame, label_col: str = "label_str") -> DataFrame:
    """Per label: files, undecodable, gray/colour counts, size ranges, squares."""
    ok = F.col("decode_ok")
    return probed.groupBy(label_col).agg(
        F.count("*").cast("bigint").alias("n_files"),
        F.count(F.when(~ok, 1)).cast("bigint").alias("n_undecodable"),
        F.count(F.when(ok & (F.col("n_channels") == 1), 1)).cast("bigint").alias("n_gray"),
        F.count(F.when(ok & F.col("n_channels").isin(3, 4), 1)).cast("bigint").alias("n_color"),
        F.min(F.when(ok, F.col("height"))).alias("min_height"),
        F.max(F.when(ok, F.col("height"))).alias("max_height"),
        F.min(F.when(ok, F.col("width"))).alias("min_width"),
        F.max(F.when(ok, F.col("width"))).alias("max_width"),
        F.count(F.when(ok & (F.col("height") == F.col("width")), 1)).cast("bigint").alias("n_square"),
    )


def mean_image(preprocessed: DataFrame, label_col: str = "label_str", array_col: str = "image_array") -> DataFrame:
    """Element-wise mean image per label, over decodable files only.

    ``Summarizer`` keeps a partial mean per task, so a hot class is combined
    map-side rather than gathered into one task.
    """
    ok = preprocessed.where(F.col("decode_ok"))
    agg = ok.groupBy(label_col).agg(
        F.count("*").cast("bigint").alias("n_images"),
        Summarizer.mean(array_to_vector(F.col(array_col))).alias("_mean"),
    )
    return agg.select(label_col, "n_images", vector_to_array("_mean").alias("mean_array"))


def brightness_quartiles(images: DataFrame, label_col: str = "label_str", brightness_col: str = "brightness",
                         accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of a per-image brightness column by label.

    ``percentile_approx`` keeps a bounded sketch per task and label, so a hot
    class is summarised map-side rather than gathered into one task.
    """
    q = F.percentile_approx(brightness_col, [0.25, 0.5, 0.75], accuracy)
    agg = images.groupBy(label_col).agg(F.count("*").cast("bigint").alias("n_images"), q.alias("_q"))
    return agg.select(label_col, "n_images", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])])