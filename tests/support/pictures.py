"""Helpers for generating, encoding and decoding test images."""

import struct
import zlib

import numpy as np

from pixelfold.functions.pixels import RGB_IMAGE_TYPE

# Synthetic error response that a failed download might leave in place of an image.
NOT_AN_IMAGE = b"<error>no such picture</error>"


def make_random_image(seed, height=8, width=8, channels=3):
    """Return a random uint8 pixel array of shape (height, width, channels)."""
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), np.uint8
    )


def encode_bmp(rgb):
    height, width, _ = rgb.shape
    body = b"".join(row.tobytes() + bytes(-3 * width % 4) for row in rgb[::-1, :, ::-1])
    header = struct.pack("<I4xIIiiHH24x", 54 + len(body), 54, 40, width, height, 1, 24)
    return b"BM" + header + body


def decode_bmp(content):
    """Decode :func:`encode_bmp` output; return None for missing, truncated or non-BMP content."""
    if (
        not content
        or content[:2] != b"BM"
        or len(content) < int.from_bytes(content[2:6], "little")
    ):
        return None
    width, height = struct.unpack_from("<ii", content, 18)
    rows = np.frombuffer(content, np.uint8, offset=54).reshape(height, -1)
    return rows[::-1, : 3 * width].reshape(height, width, 3)[:, :, ::-1]


def encode_png(pixels, palette=None):
    """Encode 8- or 16-bit greyscale, grey-alpha, RGB or RGBA pixels, or palette indices, as PNG."""
    height, width, channels = pixels.shape
    colour_type = {1: 0, 2: 4, 3: 2, 4: 6}[channels] if palette is None else 3
    scanlines = b"".join(
        b"\0" + row.astype(f">u{pixels.itemsize}").tobytes() for row in pixels
    )
    return _build_png_file(
        (width, height, 8 * pixels.itemsize, colour_type), scanlines, palette
    )


def make_black_png(size):
    """Build a square black PNG, using 1-bit pixels to keep memory usage low at large sizes."""
    return _build_png_file((size, size, 1, 0), bytes(size * (1 + (size + 7) // 8)))


def _build_png_file(header, scanlines, palette=None):
    def encode_chunk(chunk_type, data):
        checksum = struct.pack(">I", zlib.crc32(chunk_type + data))
        return struct.pack(">I", len(data)) + chunk_type + data + checksum

    return (
        b"\x89PNG\r\n\x1a\n"
        + encode_chunk(b"IHDR", struct.pack(">IIBB3x", *header))
        + (b"" if palette is None else encode_chunk(b"PLTE", palette.tobytes()))
        + encode_chunk(b"IDAT", zlib.compress(scanlines))
        + encode_chunk(b"IEND", b"")
    )


def jpeg(spark, pixels):
    """Encode pixels as JPEG with the JVM's ImageIO writer at its default quality."""
    jvm = spark._jvm
    image = jvm.javax.imageio.ImageIO.read(
        jvm.java.io.ByteArrayInputStream(encode_png(pixels))
    )
    output = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(image, "jpeg", output)
    return bytes(output.toByteArray())


def encode_max_quality_jpeg(spark, pixels, full_chroma=False, progressive=False):
    """Encode greyscale, RGB or four-channel pixels as JPEG at maximum quality.

    Rounding is the only loss apart from chroma subsampling, which ``full_chroma`` disables.
    """
    imageio = spark._jvm.javax.imageio
    java = spark._jvm.java
    image = imageio.ImageIO.read(java.io.ByteArrayInputStream(encode_png(pixels)))
    writers = imageio.ImageIO.getImageWritersByFormatName("jpeg")
    writer = invoke_jvm_method(spark, "java.util.Iterator", writers, "next")
    write_params = imageio.plugins.jpeg.JPEGImageWriteParam(None)
    write_params.setCompressionMode(imageio.ImageWriteParam.MODE_EXPLICIT)
    write_params.setCompressionQuality(1.0)
    write_params.setProgressiveMode(int(progressive))

    def invoke_writer(*args):
        return invoke_jvm_method(spark, "javax.imageio.ImageWriter", writer, *args)

    metadata = None
    if full_chroma:
        image_type = imageio.ImageTypeSpecifier(image)
        metadata = invoke_writer("getDefaultImageMetadata", image_type, write_params)
        target = spark, "javax.imageio.metadata.IIOMetadata", metadata
        tree = invoke_jvm_method(*target, "getAsTree", "javax_imageio_jpeg_image_1.0")
        for factor in ("HsamplingFactor", "VsamplingFactor"):
            specs = tree.getElementsByTagName("componentSpec")
            invoke_jvm_method(
                spark, "org.w3c.dom.NodeList", specs, "item", 0
            ).setAttribute(factor, "1")
        invoke_jvm_method(*target, "setFromTree", "javax_imageio_jpeg_image_1.0", tree)
    output = java.io.ByteArrayOutputStream()
    stream = imageio.stream.MemoryCacheImageOutputStream(output)
    invoke_writer("setOutput", stream)
    source = image.getRaster() if pixels.shape[2] == 4 else image
    invoke_writer("write", None, imageio.IIOImage(source, None, metadata), write_params)
    stream.close()
    return bytes(output.toByteArray())


def invoke_jvm_method(spark, public_type, target, method_name, *args):
    """Invoke a method by reflection on ``public_type`` when the target's class is inaccessible."""
    java = spark._jvm.java
    methods = java.lang.Class.forName(public_type).getMethods()
    overloads = (method for method in methods if method.getName() == method_name)
    (method,) = (
        method for method in overloads if method.getParameterCount() == len(args)
    )
    java_args = spark.sparkContext._gateway.new_array(java.lang.Object, len(args))
    for i, arg in enumerate(args):
        java_args[i] = arg
    return method.invoke(target, java_args)


def make_images_df(spark, rgb_arrays):
    """Build an ``id, image`` DataFrame from RGB arrays; None entries become null images."""
    images = [
        None if rgb is None else (*rgb.shape[:2], rgb.tobytes()) for rgb in rgb_arrays
    ]
    return spark.createDataFrame(
        list(enumerate(images)), f"id int, image {RGB_IMAGE_TYPE}"
    )


def to_pixel_array(image):
    """Convert a collected image struct to an array of shape (height, width, 3)."""
    return np.frombuffer(image.pixels, np.uint8).reshape(image.height, image.width, 3)


def write_tree(root, files):
    """Write a ``{relative path: bytes}`` mapping as files under ``root``."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content)
    return str(root)
