-- uses: turnover_figures
SELECT * EXCLUDE (t, s, p, n) FROM turnover_figures
