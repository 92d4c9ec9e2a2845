-- uses: feed_lines
SELECT * EXCLUDE (line_no, wtmp_dup) FROM merged_lines
