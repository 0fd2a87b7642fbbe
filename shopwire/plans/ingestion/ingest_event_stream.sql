-- uses: sink_records
SELECT sink, day, count(*) AS records FROM sink_records GROUP BY ALL
