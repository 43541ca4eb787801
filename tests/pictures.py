"""Test image builders and unoptimized reference implementations of the image operations."""

import struct
import zlib
from itertools import product

import numpy as np

ADAM7_PASSES = (
    (0, 0, 8, 8),
    (4, 0, 8, 8),
    (0, 4, 4, 8),
    (2, 0, 4, 4),
    (0, 2, 2, 4),
    (1, 0, 2, 2),
    (0, 1, 1, 2),
)
COLOUR_TYPE_BY_CHANNELS = {1: 0, 2: 4, 3: 2, 4: 6}


def random_image(height, width, channels=3, seed=0):
    return np.random.default_rng(seed).integers(
        0, 256, (height, width, channels), dtype=np.uint8
    )


def encode_png(samples, depth=8, filters=(0,), interlaced=False, palette=None):
    """Encode a height x width x channels array as PNG, cycling through ``filters`` by scanline."""
    height, width, channels = samples.shape
    stream = b""
    for left, top, step_x, step_y in ADAM7_PASSES if interlaced else [(0, 0, 1, 1)]:
        pass_samples = samples[top::step_y, left::step_x]
        scanlines = (
            [_pack_samples(row.ravel(), depth) for row in pass_samples]
            if pass_samples.size
            else []
        )
        for index, scanline in enumerate(scanlines):
            previous = scanlines[index - 1] if index else bytes(len(scanline))
            stream += _filter_scanline(
                scanline,
                previous,
                filters[index % len(filters)],
                max(1, channels * depth // 8),
            )
    colour_type = COLOUR_TYPE_BY_CHANNELS[channels] if palette is None else 3
    compressed = zlib.compress(stream)
    chunks = [
        (
            b"IHDR",
            struct.pack(
                ">IIBBBBB", width, height, depth, colour_type, 0, 0, interlaced
            ),
        ),
        *([] if palette is None else [(b"PLTE", palette.tobytes())]),
        (b"IDAT", compressed[:7]),
        (b"IDAT", compressed[7:]),
        (b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
        for chunk_type, body in chunks
    )


def convert_image(spark, png, format_name):
    """Convert PNG bytes to another image format using Java ImageIO."""
    jvm = spark.sparkContext._jvm
    output_stream = jvm.java.io.ByteArrayOutputStream()
    image = jvm.javax.imageio.ImageIO.read(jvm.java.io.ByteArrayInputStream(png))
    assert jvm.javax.imageio.ImageIO.write(image, format_name, output_stream)
    return bytes(output_stream.toByteArray())


def reference_resize(image, height, width):
    """Resize an image by bilinear interpolation, using one triangular weight matrix per axis."""

    def build_weights(old_size, new_size):
        positions = [
            min(max((index + 0.5) * old_size / new_size - 0.5, 0), old_size - 1)
            for index in range(new_size)
        ]
        return np.array(
            [
                [max(0, 1 - abs(position - source)) for source in range(old_size)]
                for position in positions
            ]
        )

    row_weights = build_weights(image.shape[0], height)
    column_weights = build_weights(image.shape[1], width)
    return np.stack(
        [row_weights @ image[..., channel] @ column_weights.T for channel in range(3)],
        axis=2,
    )


def reference_embedding(image, filters, biases):
    resized = reference_resize(image, 299, 299) / 255
    patch_origins = product(range(0, 271, 15), repeat=2)
    responses = [
        filters @ resized[top : top + 29, left : left + 29].ravel() + biases
        for top, left in patch_origins
    ]
    return np.maximum(np.max(responses, axis=0), 0)


def write_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)


def _pack_samples(samples, depth):
    bits = "".join(format(sample, f"0{depth}b") for sample in samples)
    return bytes(
        int(bits[start : start + 8].ljust(8, "0"), 2)
        for start in range(0, len(bits), 8)
    )


def _filter_scanline(scanline, previous, filter_type, bytes_per_pixel):
    result = [filter_type]
    for index, value in enumerate(scanline):
        up = previous[index]
        left, upper_left = (
            (scanline[index - bytes_per_pixel], previous[index - bytes_per_pixel])
            if index >= bytes_per_pixel
            else (0, 0)
        )
        paeth = min(
            (left, up, upper_left),
            key=lambda neighbour: abs(left + up - upper_left - neighbour),
        )
        result.append(
            (value - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
        )
    return bytes(result)
