"""Avatar images: raw files to pixel rows, and pixel rows to uniform B,G,R.

``read_image_files`` decodes image files with Spark's image source (which
yields OpenCV-compatible B,G,R[,A] bytes) into the ``images`` table layout.
``image_scan`` keeps valid rows and rewrites them as 3-channel B,G,R.
``decode_files`` does both for downloaded files that are kept in a table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions import png
from clientele.functions.pixels import bgr_bytes, valid_picture

# The decoder travels with the query, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(png)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PICTURES = "origin string, height int, width int, nChannels int, data binary"


def read_image_files(spark: SparkSession, path: str, *, recursive: bool = True) -> DataFrame:
    """Decode the image files under ``path`` into ``images`` rows.

    Undecodable files are kept with shape -1 and empty data, the way the
    ``images`` table records them, so ``image_scan`` can skip them.
    """
    raw = (spark.read.format("image").option("dropInvalid", False)
           .option("recursiveFileLookup", str(recursive).lower()).load(path))
    i = F.col("image")
    return raw.select(i["origin"].alias("origin"), i["height"].alias("height"),
                      i["width"].alias("width"), i["nChannels"].alias("nChannels"),
                      i["mode"].alias("mode"), i["data"].alias("data"))


def image_scan(images: DataFrame) -> DataFrame:
    """Valid images as ``(origin, height, width, nChannels=3, data=B,G,R bytes)``."""
    return (images.where(valid_picture())
            .select("origin", "height", "width", F.lit(3).alias("nChannels"),
                    bgr_bytes().alias("data")))


def decode_files(files: DataFrame) -> DataFrame:
    """Pictures of downloaded PNG files: ``files`` holds ``url`` and ``content``.

    The result is what duplicate detection reads as images, under the avatar's
    URL.  Files that are NULL, empty, cut off, damaged or no PNG give no row;
    the URL's ending and the content type a server named do not matter.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = ((url, png.decode(content)) for url, content in zip(batch["url"], batch["content"]))
            yield pd.DataFrame([(url, picture[0], picture[1], 3, picture[2]) for url, picture in found if picture],
                               columns=["origin", "height", "width", "nChannels", "data"])

    return files.select("url", "content").mapInPandas(run, PICTURES)


def renewed_images(images: DataFrame, decoded: DataFrame) -> DataFrame:
    """``images`` with the newly ``decoded`` pictures in place of older ones under the same URL."""
    new = decoded.withColumn("mode", F.lit(16))  # three channels of 8 bits
    return images.join(decoded.select("origin"), "origin", "left_anti").unionByName(new.select(*images.columns))
