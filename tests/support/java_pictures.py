"""Image encoding and decoding with Java ImageIO, called directly in the test session's JVM."""

from __future__ import annotations

import numpy as np
from pyspark.sql import SparkSession

from tests.support.picture_files import png_file
from tileloom.kernels.decoding import decode_rgb


def convert_image(
    content: bytes,
    file_format: str,
    compression: str | None = None,
    progressive: bool = False,
) -> bytes:
    jvm = SparkSession.active().sparkContext._jvm
    image_io = jvm.javax.imageio.ImageIO
    output = jvm.java.io.ByteArrayOutputStream()
    writer = image_io.getImageWritersByFormatName(file_format).next()
    stream = image_io.createImageOutputStream(output)
    options = writer.getDefaultWriteParam()
    if compression:
        options.setCompressionMode(jvm.javax.imageio.ImageWriteParam.MODE_EXPLICIT)
        options.setCompressionType(compression)
    if progressive:
        options.setProgressiveMode(jvm.javax.imageio.ImageWriteParam.MODE_DEFAULT)
    writer.setOutput(stream)
    buffered_image = image_io.read(jvm.java.io.ByteArrayInputStream(content))
    writer.write(None, jvm.javax.imageio.IIOImage(buffered_image, None, None), options)
    stream.close()
    return output.toByteArray()


def encode_image(image: np.ndarray, file_format: str, **options: object) -> bytes:
    return convert_image(png_file(image), file_format, **options)


def decode_any(content: bytes) -> np.ndarray | None:
    """Decode with `decode_rgb`, first converting JPEGs that have an end-of-image marker to PNG."""
    is_complete_jpeg = content.startswith(b"\xff\xd8") and content.endswith(b"\xff\xd9")
    return decode_rgb(convert_image(content, "png") if is_complete_jpeg else content)
