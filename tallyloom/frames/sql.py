"""DuckDB reference implementations of the frame queries, used in tests. Each pixel is six hex digits."""

_FRAMES = """
SELECT frame_id, height, width,
       CASE WHEN height > 0 AND width > 0 AND octet_length(pixels) = 3::BIGINT * height * width
            THEN regexp_extract_all(hex(pixels), '.{6}') END AS colours
FROM game_frames
"""

CHANNEL_SWAPPED_FRAMES = f"""
SELECT frame_id, height, width,
       unhex(array_to_string([rgb[5:6] || rgb[3:4] || rgb[1:2] FOR rgb IN colours], '')) AS pixels
FROM ({_FRAMES})
"""

DOWNSCALED_FRAMES = f"""
WITH sized AS (
    SELECT *, width // 5 AS new_width, trunc(new_width * (height::DOUBLE / width))::INT AS new_height
    FROM ({_FRAMES})
    WHERE colours IS NOT NULL
),
shrunk AS (
    SELECT frame_id, new_height, new_width, unhex(array_to_string([
        colours[1 + (2 * (place // new_width) + 1) * height // (2 * new_height) * width
                  + (2 * (place % new_width) + 1) * width // (2 * new_width)]
        FOR place IN range(new_height * new_width)
    ], '')) AS pixels
    FROM sized
    WHERE new_height > 0
)
SELECT frame_id, new_height, new_width, shrunk.pixels FROM game_frames LEFT JOIN shrunk USING (frame_id)
"""

TRANSITIONS = f"""
WITH pairs AS (
    SELECT frame_id, lead(frame_id) OVER steps AS next_frame_id, episode_id, step_no,
           lead(frame_id, 2) OVER steps IS NULL AS is_done
    FROM game_frames
    WINDOW steps AS (PARTITION BY episode_id ORDER BY step_no, frame_id)
),
screens AS ({DOWNSCALED_FRAMES})
SELECT pairs.frame_id, next_frame_id, episode_id,
       row_number() OVER (ORDER BY episode_id, step_no, pairs.frame_id) AS reward, is_done,
       earlier.new_height AS height, earlier.new_width AS width, earlier.pixels,
       later.new_height AS next_height, later.new_width AS next_width, later.pixels AS next_pixels
FROM pairs JOIN screens AS earlier USING (frame_id) JOIN screens AS later ON later.frame_id = next_frame_id
"""
