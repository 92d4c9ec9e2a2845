-- uses: feed_lines
SELECT * EXCLUDE (line_no), strftime(pulled_at, '%Y%m%dT%H%M%SZ') AS pull_stamp FROM merged_lines
