"""Tests for image decoding. All corrupt files used here are synthetic."""

import struct

import numpy as np
import pytest

from pixelfold.operators.images import decode_images, list_invalid_images
from pixelfold.queries import collection, pictures
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, physical_plan
from tests.support.pictures import (
    NOT_AN_IMAGE,
    make_black_png,
    encode_bmp,
    encode_max_quality_jpeg,
    jpeg,
    to_pixel_array,
    make_random_image,
    encode_png,
    decode_bmp,
)


def decode(spark, contents):
    files_df = spark.createDataFrame(
        list(enumerate(contents)), "id int, content binary"
    )
    rows = sorted(decode_images(files_df).collect())
    return [row.image and to_pixel_array(row.image) for row in rows]


def gradient(channels):
    y, x = np.mgrid[:33, :47]
    return np.stack([40 + 2 * x, 200 - y, 90 + x + y][:channels], axis=-1).astype(
        np.uint8
    )


def test_lossless_formats_decode_exactly(spark):
    rgba = make_random_image(0, 5, 7, 4)
    palette = make_random_image(1, 1, 256)[0]
    rgb, grey = rgba[:, :, :3], rgba[:, :, :1]
    cases = [
        (encode_bmp(rgb), rgb),
        (encode_png(rgb), rgb),
        (encode_png(rgba), rgb),
        (encode_png(grey), grey.repeat(3, axis=2)),
        (encode_png(rgba[:, :, :2]), grey.repeat(3, axis=2)),
        (encode_png(grey, palette), palette[grey[:, :, 0]]),
        (encode_png(rgb.astype(np.uint16) * 257), rgb),
    ]
    for actual, (_, expected) in zip(
        decode(spark, [content for content, _ in cases]), cases
    ):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("channels", [1, 3])
def test_jpeg_round_trips_within_tolerance_without_gamma_shift(spark, channels):
    (actual,) = decode(spark, [jpeg(spark, gradient(channels))])
    assert actual.shape == (33, 47, 3)
    assert np.abs(actual.astype(int) - gradient(channels)).mean() < 1.5


@pytest.mark.parametrize("progressive", [False, True])
@pytest.mark.parametrize(("channels", "sampling"), [(1, 0x11), (3, 0x11), (3, 0x22)])
def test_max_quality_jpeg_pixel_error_is_at_most_four(
    spark, channels, sampling, progressive
):
    # Chroma subsampling only preserves smooth colours, so use a gradient for that case.
    pixels = gradient(3) if sampling == 0x22 else make_random_image(7, 33, 47, channels)
    content = encode_max_quality_jpeg(
        spark, pixels, channels == 3 and sampling == 0x11, progressive
    )
    assert (
        content[content.index(b"\xff\xc2" if progressive else b"\xff\xc0") + 11]
        == sampling
    )
    assert np.abs(decode(spark, [content])[0].astype(int) - pixels).max() <= 4


def test_cmyk_jpeg_is_converted_to_rgb(spark):
    inverted_cmyk = make_random_image(8, 16, 24, 4)
    inverted_cmyk[0, 0] = 128
    (actual,) = decode(spark, [encode_max_quality_jpeg(spark, inverted_cmyk)])
    assert (
        np.abs(actual - inverted_cmyk[:, :, :3] * (inverted_cmyk[:, :, 3:] / 255)).max()
        <= 4
    )
    assert actual[0, 0] == pytest.approx([64] * 3, abs=2)


def test_icc_profile_is_ignored(spark):
    colour = spark._jvm.java.awt.color
    linear_icc = bytes(
        colour.ICC_Profile.getInstance(colour.ColorSpace.CS_LINEAR_RGB).getData()
    )
    original = jpeg(spark, gradient(3))

    def with_profile(profile):
        body = b"ICC_PROFILE\0\1\1" + profile
        return (
            original[:20]
            + b"\xff\xe2"
            + struct.pack(">H", len(body) + 2)
            + body
            + original[20:]
        )

    expected, *actual = decode(
        spark, [original, with_profile(linear_icc), with_profile(linear_icc[:50])]
    )
    np.testing.assert_array_equal(actual, [expected] * 2)


def test_large_image_is_valid_unless_truncated(spark):
    content = encode_png(np.zeros((12000, 12000, 1), np.uint8))
    rows = [("whole", None, content), ("cut", None, content[:-400] + content[-12:])]
    files_df = spark.createDataFrame(
        rows, "path string, label string, content binary"
    ).coalesce(1)
    assert_rows_equal(list_invalid_images(files_df).select("path"), [("cut",)])
    sizes_df = decode_images(files_df).selectExpr("path", "length(image.pixels)")
    assert_rows_equal(sizes_df, [("whole", 3 * 12000**2), ("cut", None)])


def test_oversized_image_fails_job_but_leaves_session_usable(spark):
    content = make_black_png(24000)
    files_df = spark.createDataFrame(
        [("huge", "black", content)], ["path", "label", "content"]
    )
    assert list_invalid_images(files_df).isEmpty()
    with pytest.raises(Exception, match="A sound PNG of 24000 by 24000 pixels"):
        decode(spark, [content])
    assert decode(spark, [content[:-100] + content[-12:]]) == [None]


def test_file_truncated_at_any_offset_is_invalid(spark):
    rgb = make_random_image(2, 17, 9)
    truncated = [
        data[:n]
        for data in (jpeg(spark, rgb), encode_png(rgb), encode_bmp(rgb))
        for n in range(len(data))
    ]
    assert [
        len(prefix)
        for prefix, image in zip(truncated, decode(spark, truncated))
        if image is not None
    ] == []
    rows = [(str(i), None, prefix) for i, prefix in enumerate(truncated)]
    files_df = spark.createDataFrame(rows, "path string, label string, content binary")
    assert list_invalid_images(files_df).count() == len(truncated)


def test_truncated_jpeg_is_invalid_despite_end_marker_or_padding(spark):
    truncated = jpeg(spark, make_random_image(3, 32, 32))[:-150]
    assert decode(spark, [truncated + b"\xff\xd9", truncated + bytes(4000)]) == [
        None,
        None,
    ]


def test_comments_and_trailing_bytes_are_ignored(spark):
    rgb = make_random_image(4, 16, 16)
    original = jpeg(spark, rgb)
    comment = b"\xff\xfe" + struct.pack(">H", 60002) + b"\xff\xd9" * 30000
    variants = [
        original + bytes(500),
        original + original[:40],
        original[:20] + comment + original[20:],
    ]
    expected, *actual = decode(spark, [original, *variants])
    for pixels in actual:
        np.testing.assert_array_equal(pixels, expected)
    for pixels in decode(spark, [encode_png(rgb) + b"tail", encode_bmp(rgb) + b"tail"]):
        np.testing.assert_array_equal(pixels, rgb)


def test_invalid_images_are_deduplicated_and_have_a_reason(spark):
    oversized = bytearray(encode_bmp(make_random_image(5)))
    struct.pack_into("<ii", oversized, 18, 20000, 20000)
    contents = [
        None,
        b"",
        NOT_AN_IMAGE,
        bytes(600),
        bytes(oversized),
        encode_bmp(make_random_image(5)),
    ]
    rows = [(f"{i}.jpg", None, content) for i, content in enumerate(contents)] * 2
    files_df = spark.createDataFrame(rows, "path string, label string, content binary")
    invalid_rows = sorted(list_invalid_images(files_df).collect())
    assert [row.length for row in invalid_rows] == [
        None,
        0,
        len(NOT_AN_IMAGE),
        600,
        len(oversized),
    ]
    assert all(row.reason for row in invalid_rows)


def test_rejects_overstated_header_dimensions_but_accepts_blank_image(spark):
    blank = jpeg(spark, np.zeros((800, 800, 1), np.uint8))
    corrupt = bytearray(blank)
    struct.pack_into(">HH", corrupt, blank.index(b"\xff\xc0") + 5, 11000, 11000)
    rows = [("blank", None, blank), ("lying", None, bytes(corrupt))]
    files_df = spark.createDataFrame(rows, "path string, label string, content binary")
    (invalid_row,) = list_invalid_images(files_df).collect()
    assert invalid_row.path == "lying" and "too short" in invalid_row.reason


def test_decoding_needs_no_python_worker_and_no_shuffle(spark, sample_dir):
    plan = physical_plan(pictures.decode_images(spark, sample_dir))
    assert "Python" not in plan and "Exchange" not in plan


def test_decoding_works_in_new_session(spark):
    assert decode(spark.newSession(), [encode_bmp(make_random_image(6))])[0].shape == (
        8,
        8,
        3,
    )


def has_end_marker(content):
    """Return whether the content has a JPEG or PNG end marker, or is a complete BMP."""
    if content[:2] == b"\xff\xd8":
        return content.rfind(b"\xff\xd9") > content.rfind(b"\xff\xda") > 0
    return b"IEND" in content or decode_bmp(content) is not None


def test_only_incomplete_files_decode_to_null(spark, data_dir):
    decoded_df = pictures.decode_images(spark, data_dir)
    actual_df = decoded_df.selectExpr(
        "path", "label", "length(pixels) = 3 * height * width"
    )
    files = brute_force.image_files(data_dir)
    assert_rows_equal(
        actual_df,
        [(f["path"], f["label"], has_end_marker(f["content"]) or None) for f in files],
    )


def test_lists_invalid_images_in_compacted_table(spark, data_dir):
    rows = brute_force.read_rows(data_dir, "packed_images")
    invalid_rows = [row for row in rows if not has_end_marker(row["content"] or b"")]
    expected = {(row["path"], row["label"]) for row in invalid_rows}
    assert_rows_equal(
        pictures.list_invalid_images(spark, data_dir).select("path", "label"), expected
    )


def test_label_funnel_counts_every_stage(spark, data_dir):
    all_files = brute_force.read_rows(data_dir, "image_files")
    all_labels = [brute_force.get_parent_folder(file["path"]) for file in all_files]
    files = brute_force.image_files(data_dir)
    expected = []
    for label in set(all_labels):
        label_files = [file for file in files if file["label"] == label]
        is_valid = [has_end_marker(file["content"]) for file in label_files[:45]]
        stage_counts = (
            len(label_files),
            len(is_valid),
            is_valid.count(False),
            is_valid.count(True),
        )
        expected.append((label, all_labels.count(label), *stage_counts))
    assert_rows_equal(collection.label_funnel(spark, data_dir), expected)
