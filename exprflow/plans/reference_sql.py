"""Reference SQL (DuckDB dialect) stating what the jobs in ``queries`` return.

Each constant is a complete query over views named after the landing tables
(``expression_counts``, ``sample_sheet``, ``gene_annotation``,
``gene_lengths``, ``series_lines``). They are written for plain clarity, not
speed, and serve as independent statements of each job's result in tests.
Jobs whose output carries the run's own timestamp (``updated_at``) have their
rows stated here without that column.
"""

# ---------------------------------------------------------------- shared steps

_VALID = """
valid AS (
  SELECT DISTINCT series_id, sample_id, gene_id, raw_count, loaded_at, batch_seq
  FROM expression_counts
  WHERE raw_count IS NOT NULL AND isfinite(raw_count) AND raw_count >= 0
)"""

_METRICS = _VALID + """,
metrics AS (
  SELECT sample_id, loaded_at,
         sum(raw_count) AS total_counts,
         count(*) FILTER (WHERE raw_count > 0) AS detected_genes,
         coalesce(sum(raw_count) FILTER (WHERE starts_with(upper(gene_id), 'MT-')), 0.0) AS mito_counts
  FROM valid GROUP BY sample_id, loaded_at
),
metric_rows AS (
  SELECT sample_id, loaded_at, total_counts, detected_genes, mito_counts,
         mito_counts / greatest(total_counts, 1.0) AS mito_fraction,
         log2(greatest(total_counts, 1.0)) AS library_size_log2
  FROM metrics
)"""

_VERDICT = _METRICS + """,
limits AS (SELECT count(*) / 4.0 AS min_genes FROM gene_annotation),
verdict AS (
  SELECT m.*,
         (total_counts >= 500000 AND detected_genes >= l.min_genes AND mito_fraction <= 0.30) AS qc_pass,
         concat_ws(' | ',
           CASE WHEN total_counts < 500000 THEN 'LOW_LIBRARY_SIZE' END,
           CASE WHEN detected_genes < l.min_genes THEN 'FEW_GENES_DETECTED' END,
           CASE WHEN mito_fraction > 0.30 THEN 'HIGH_MITO_FRACTION' END) AS qc_fail_reason
  FROM metric_rows m CROSS JOIN limits l
)"""

_NORMALIZED = _VERDICT + """,
totals AS (
  SELECT v.*, sum(raw_count) OVER (PARTITION BY sample_id, loaded_at) AS upload_total FROM valid v
),
normalized AS (
  SELECT t.sample_id, t.gene_id, t.raw_count,
         CASE WHEN upload_total > 0 THEN raw_count / upload_total * 1000000.0 ELSE 0.0 END AS tpm,
         log2(CASE WHEN upload_total > 0 THEN raw_count / upload_total * 1000000.0 ELSE 0.0 END + 1.0)
           AS log2_tpm_plus1,
         q.qc_pass, q.qc_fail_reason, t.loaded_at
  FROM totals t JOIN verdict q USING (sample_id, loaded_at)
)"""

_WINNER_ORDER = """loaded_at DESC NULLS LAST, raw_count DESC NULLS LAST, tpm DESC NULLS LAST,
           log2_tpm_plus1 DESC NULLS LAST, qc_pass DESC NULLS LAST, qc_fail_reason DESC NULLS LAST"""

_STAGED = _NORMALIZED + """,
cleaned AS (
  SELECT trim(upper(gene_id)) AS gene_id, trim(upper(sample_id)) AS sample_id,
         raw_count, tpm, log2_tpm_plus1, qc_pass,
         nullif(trim(qc_fail_reason), '') AS qc_fail_reason, loaded_at
  FROM normalized
  WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL AND tpm >= 0 AND raw_count >= 0
),
staged AS (
  SELECT gene_id, sample_id, raw_count, tpm, log2_tpm_plus1, qc_pass, qc_fail_reason, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY gene_id, sample_id ORDER BY """ + _WINNER_ORDER + """) AS rn
        FROM cleaned)
  WHERE rn = 1
),
passing AS (SELECT * FROM staged WHERE qc_pass),
gene_stats AS (
  SELECT gene_id, count(DISTINCT sample_id) AS n_samples, avg(tpm) AS mean_tpm,
         stddev_samp(tpm) AS std_tpm, avg(log2_tpm_plus1) AS mean_log2tpm,
         count(*) FILTER (WHERE tpm = 0) AS n_zero_samples
  FROM passing GROUP BY gene_id
)"""

_CONDITIONS = """
conditions AS (
  SELECT DISTINCT sample_id, condition FROM (
    SELECT trim(upper(sample_id)) AS sample_id,
           CASE WHEN upper(condition) IN ('TUMOR', 'CANCER', 'PDAC') THEN 'TUMOR'
                WHEN upper(condition) IN ('NORMAL', 'ADJACENT', 'HEALTHY') THEN 'NORMAL' END AS condition
    FROM sample_sheet)
  WHERE condition IS NOT NULL AND sample_id IS NOT NULL
)"""

_GENE_EXPRESSION = _STAGED + """,
gene_expression AS (
  SELECT p.gene_id, p.sample_id, p.raw_count, p.tpm, p.log2_tpm_plus1,
         CASE WHEN s.mean_tpm >= 100 THEN 'HIGH' WHEN s.mean_tpm >= 10 THEN 'MEDIUM'
              WHEN s.mean_tpm >= 1 THEN 'LOW' ELSE 'VERY_LOW' END AS expression_class,
         CASE WHEN s.mean_tpm > 0 THEN s.std_tpm / s.mean_tpm END AS coeff_of_variation,
         s.n_zero_samples::DOUBLE / s.n_samples AS pct_zero_samples,
         starts_with(p.gene_id, 'MT-') AS is_mitochondrial
  FROM passing p JOIN gene_stats s USING (gene_id)
  WHERE s.n_zero_samples::DOUBLE / s.n_samples < 0.80
),""" + _CONDITIONS + """,
condition_stats AS (
  SELECT e.gene_id, c.condition, avg(e.log2_tpm_plus1) AS mean_log2tpm, avg(e.tpm) AS mean_tpm,
         count(DISTINCT e.sample_id) AS n_samples
  FROM gene_expression e JOIN conditions c USING (sample_id)
  GROUP BY e.gene_id, c.condition
),
pairs AS (
  SELECT t.gene_id, t.mean_log2tpm AS mean_log2tpm_tumor, n.mean_log2tpm AS mean_log2tpm_normal,
         t.mean_tpm AS mean_tpm_tumor, n.mean_tpm AS mean_tpm_normal,
         t.n_samples AS n_tumor_samples, n.n_samples AS n_normal_samples
  FROM condition_stats t JOIN condition_stats n
    ON t.gene_id = n.gene_id AND t.condition = 'TUMOR' AND n.condition = 'NORMAL'
),
fold AS (
  SELECT *, mean_log2tpm_tumor - mean_log2tpm_normal AS log2_fold_change FROM pairs
),
classes AS (
  SELECT *,
         CASE WHEN log2_fold_change > 0.5 THEN 'UP' WHEN log2_fold_change < -0.5 THEN 'DOWN'
              ELSE 'UNCHANGED' END AS direction,
         CASE WHEN abs(log2_fold_change) >= 2 THEN 'STRONG (≥4x)'
              WHEN abs(log2_fold_change) >= 1 THEN 'MODERATE (≥2x)' ELSE 'WEAK (<2x)' END AS fc_bucket
  FROM fold
),
signatures AS (
  SELECT gene_id, mean_log2tpm_tumor, mean_log2tpm_normal, mean_tpm_tumor, mean_tpm_normal,
         n_tumor_samples, n_normal_samples, log2_fold_change, direction, fc_bucket,
         CASE WHEN mean_tpm_tumor >= 100 THEN 'HIGH' WHEN mean_tpm_tumor >= 10 THEN 'MEDIUM'
              WHEN mean_tpm_tumor >= 1 THEN 'LOW' ELSE 'VERY_LOW' END AS expression_class,
         row_number() OVER (ORDER BY round(abs(log2_fold_change), 9) DESC, gene_id ASC) AS rank_by_change
  FROM classes WHERE abs(log2_fold_change) > 0.1
)"""

# ---------------------------------------------------------------- counts and QC

VALID_COUNT_ROWS = "WITH" + _VALID + " SELECT * FROM valid"

INVALID_COUNT_ROWS = """
SELECT series_id, sample_id, gene_id, raw_count, loaded_at, batch_seq,
       CASE WHEN raw_count IS NULL THEN 'NULL_COUNT'
            WHEN isnan(raw_count) OR isinf(raw_count) THEN 'NOT_FINITE'
            ELSE 'NEGATIVE' END AS reason,
       count(*) AS n_copies
FROM expression_counts
WHERE raw_count IS NULL OR NOT isfinite(raw_count) OR raw_count < 0
GROUP BY ALL
"""

TPM_PER_UPLOAD = "WITH" + _NORMALIZED + """
SELECT gene_id, sample_id, loaded_at, raw_count, tpm, log2_tpm_plus1 FROM normalized"""

UPLOAD_QC_METRICS = "WITH" + _METRICS + " SELECT * FROM metric_rows"

UPLOAD_QC_VERDICT = "WITH" + _VERDICT + " SELECT * FROM verdict"

FAILING_UPLOADS = "WITH" + _VERDICT + """
SELECT sample_id, loaded_at, total_counts, detected_genes, mito_fraction,
       total_counts < 500000 AS low_library_size,
       detected_genes < (SELECT min_genes FROM limits) AS few_genes_detected,
       mito_fraction > 0.30 AS high_mito_fraction, qc_fail_reason
FROM verdict WHERE NOT qc_pass"""

QC_PASS_SUMMARY = "WITH" + _VERDICT + """
SELECT count(*) FILTER (WHERE qc_pass) AS n_pass, count(*) AS n_total,
       100.0 * count(*) FILTER (WHERE qc_pass) / greatest(count(*), 1) AS pct_pass
FROM verdict"""

QC_BY_STUDY = "WITH" + _VERDICT + """,
upload_series AS (SELECT DISTINCT sample_id, loaded_at, series_id FROM expression_counts)
SELECT series_id, count(*) AS n_uploads, count(*) FILTER (WHERE qc_pass) AS n_pass,
       count(*) FILTER (WHERE contains(qc_fail_reason, 'LOW_LIBRARY_SIZE')) AS n_low_library,
       count(*) FILTER (WHERE contains(qc_fail_reason, 'FEW_GENES_DETECTED')) AS n_few_genes,
       count(*) FILTER (WHERE contains(qc_fail_reason, 'HIGH_MITO_FRACTION')) AS n_high_mito,
       100.0 * count(*) FILTER (WHERE qc_pass) / count(*) AS pct_pass
FROM verdict JOIN upload_series USING (sample_id, loaded_at)
GROUP BY series_id"""

TOP_MITO_FRACTION_UPLOADS = "WITH" + _VERDICT + """
SELECT CAST(row_number() OVER (ORDER BY mito_fraction DESC, sample_id, loaded_at) AS INTEGER) AS position,
       sample_id, loaded_at, mito_fraction, total_counts, qc_pass
FROM verdict ORDER BY mito_fraction DESC, sample_id, loaded_at LIMIT 20"""

LIBRARY_SIZE_BINS = "WITH" + _METRICS + "," + _CONDITIONS + """
SELECT coalesce(c.condition, 'UNLABELLED') AS condition,
       CAST(floor(m.library_size_log2) AS INTEGER) AS log2_bin, count(*) AS n_uploads
FROM metric_rows m LEFT JOIN conditions c ON trim(upper(m.sample_id)) = c.sample_id
GROUP BY ALL"""

NORMALIZATION_AUDIT = "WITH" + _NORMALIZED + """
SELECT n.sample_id, n.loaded_at, sum(n.tpm) AS tpm_total,
       CASE WHEN any_value(m.total_counts) = 0 THEN sum(n.tpm) = 0
            ELSE abs(sum(n.tpm) - 1000000.0) <= 1.0 END AS tpm_total_ok,
       count(*) FILTER (WHERE n.log2_tpm_plus1 < 0) AS n_negative_log,
       any_value(m.mito_fraction) BETWEEN 0 AND 1 AS mito_fraction_ok
FROM normalized n JOIN metric_rows m USING (sample_id, loaded_at)
GROUP BY n.sample_id, n.loaded_at"""

SAMPLE_COVERAGE = """
WITH c AS (SELECT DISTINCT trim(upper(sample_id)) AS sample_id FROM expression_counts),
     s AS (SELECT DISTINCT trim(upper(sample_id)) AS sample_id FROM sample_sheet WHERE sample_id IS NOT NULL)
SELECT sample_id, 'sample_sheet' AS missing_from FROM (SELECT sample_id FROM c EXCEPT SELECT sample_id FROM s)
UNION ALL
SELECT sample_id, 'expression_counts' AS missing_from FROM (SELECT sample_id FROM s EXCEPT SELECT sample_id FROM c)"""

NORMALIZED_ROWS = "WITH" + _NORMALIZED + " SELECT * FROM normalized"

LENGTH_AWARE_NORMALIZED_ROWS = "WITH" + _VERDICT + """,
rated AS (
  SELECT v.*, v.raw_count / coalesce(CASE WHEN l.gene_length > 0 THEN l.gene_length END, 2500.0) AS rate
  FROM valid v LEFT JOIN gene_lengths l ON v.gene_id = l.gene_id
),
totals AS (SELECT *, sum(rate) OVER (PARTITION BY sample_id, loaded_at) AS rate_total FROM rated)
SELECT t.sample_id, t.gene_id, t.raw_count,
       CASE WHEN rate_total > 0 THEN rate / rate_total * 1000000.0 ELSE 0.0 END AS tpm,
       log2(CASE WHEN rate_total > 0 THEN rate / rate_total * 1000000.0 ELSE 0.0 END + 1.0) AS log2_tpm_plus1,
       q.qc_pass, q.qc_fail_reason, t.loaded_at
FROM totals t JOIN verdict q USING (sample_id, loaded_at)"""

GENE_LENGTH_STATUS = "WITH" + _VALID + """,
genes AS (SELECT DISTINCT gene_id FROM valid WHERE gene_id IS NOT NULL)
SELECT g.gene_id, l.gene_length,
       CASE WHEN l.gene_id IS NULL THEN 'MISSING' WHEN l.gene_length IS NULL THEN 'NULL_LENGTH'
            WHEN l.gene_length <= 0 THEN 'NON_POSITIVE' ELSE 'KNOWN' END AS status,
       CASE WHEN l.gene_length > 0 THEN l.gene_length ELSE 2500.0 END AS length_used
FROM genes g LEFT JOIN gene_lengths l USING (gene_id)"""

# ---------------------------------------------------------------- staging

STAGED_ROWS = "WITH" + _STAGED + " SELECT * FROM staged"

PASSING_STAGED_ROWS = "WITH" + _STAGED + " SELECT * FROM passing"

STAGING_REJECTS = "WITH" + _NORMALIZED + """,
marked AS (
  SELECT *, trim(upper(gene_id)) AS g, trim(upper(sample_id)) AS s,
         nullif(trim(qc_fail_reason), '') AS reason_clean,
         CASE WHEN gene_id IS NULL OR sample_id IS NULL THEN 'NULL_KEY'
              WHEN tpm IS NULL OR tpm < 0 OR raw_count IS NULL OR raw_count < 0 THEN 'NEGATIVE' END AS bad
  FROM normalized
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY g, s ORDER BY loaded_at DESC NULLS LAST,
           raw_count DESC NULLS LAST, tpm DESC NULLS LAST, log2_tpm_plus1 DESC NULLS LAST,
           qc_pass DESC NULLS LAST, reason_clean DESC NULLS LAST) AS rn
  FROM marked WHERE bad IS NULL
)
SELECT gene_id, sample_id, loaded_at, raw_count, bad AS reason FROM marked WHERE bad IS NOT NULL
UNION ALL
SELECT gene_id, sample_id, loaded_at, raw_count, 'SUPERSEDED' FROM ranked WHERE rn > 1"""

DUPLICATE_KEYS = """
SELECT trim(upper(gene_id)) AS gene_id, trim(upper(sample_id)) AS sample_id, count(*) AS n_rows,
       count(DISTINCT (sample_id, loaded_at)) AS n_uploads,
       count(DISTINCT raw_count) AS n_distinct_counts,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM expression_counts WHERE gene_id IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1"""

RESUBMITTED_SAMPLES = "WITH" + _VALID + """,
uploads AS (
  SELECT DISTINCT trim(upper(sample_id)) AS s, sample_id, loaded_at FROM expression_counts
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY s ORDER BY loaded_at DESC, sample_id DESC) AS k FROM uploads
),
per_sample AS (
  SELECT s AS sample_id, count(*) AS n_uploads, count(DISTINCT sample_id) AS n_spellings,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM uploads GROUP BY s HAVING count(*) >= 2
),
sets AS (
  SELECT r.s, r.k, trim(upper(v.gene_id)) AS g, list_sort(list_distinct(list(v.raw_count))) AS vals
  FROM valid v JOIN ranked r ON v.sample_id = r.sample_id AND v.loaded_at = r.loaded_at
  WHERE r.k <= 2 AND v.gene_id IS NOT NULL
  GROUP BY r.s, r.k, trim(upper(v.gene_id))
),
changed AS (
  SELECT a.s, count(*) AS n FROM sets a JOIN sets b ON a.s = b.s AND a.g = b.g AND a.k = 1 AND b.k = 2
  WHERE a.vals <> b.vals GROUP BY a.s
)
SELECT p.*, coalesce(c.n, 0) AS n_genes_changed FROM per_sample p LEFT JOIN changed c ON p.sample_id = c.s"""

LATE_UPLOADS = """
WITH batches AS (SELECT batch_seq, max(loaded_at) AS m FROM expression_counts GROUP BY batch_seq),
marks AS (SELECT batch_seq, max(m) OVER (ORDER BY batch_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM batches),
uploads AS (SELECT sample_id, loaded_at, batch_seq, count(*) AS n_rows FROM expression_counts GROUP BY ALL)
SELECT u.sample_id, u.loaded_at, u.batch_seq, m.mark,
       (epoch_us(m.mark) - epoch_us(u.loaded_at)) / 1e6 AS lag_seconds, u.n_rows
FROM uploads u JOIN marks m USING (batch_seq) WHERE u.loaded_at <= m.mark"""

STUDY_INVENTORY = """
SELECT series_id, count(*) AS n_rows, count(DISTINCT (sample_id, loaded_at)) AS n_uploads,
       count(DISTINCT trim(upper(sample_id))) AS n_samples,
       count(*) FILTER (WHERE raw_count IS NULL OR NOT isfinite(raw_count) OR raw_count < 0) AS n_invalid,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(*) / (SELECT count(*) FROM expression_counts)::DOUBLE AS row_share
FROM expression_counts GROUP BY series_id"""

COUNT_MATRIX_SHAPE = "WITH" + _VALID + """
SELECT series_id, count(DISTINCT gene_id) AS n_genes, count(DISTINCT sample_id) AS n_samples,
       count(*) AS n_cells
FROM valid GROUP BY ROLLUP (series_id)"""

# ---------------------------------------------------------------- genes

GENE_STATISTICS = "WITH" + _STAGED + " SELECT * FROM gene_stats"

GENE_VARIABILITY = "WITH" + _STAGED + """
SELECT gene_id, CASE WHEN mean_tpm > 0 THEN std_tpm / mean_tpm END AS coeff_of_variation,
       n_zero_samples::DOUBLE / n_samples AS pct_zero_samples
FROM gene_stats"""

EXPRESSION_CLASS_COUNTS = "WITH" + _STAGED + """
SELECT CASE WHEN mean_tpm >= 100 THEN 'HIGH' WHEN mean_tpm >= 10 THEN 'MEDIUM'
            WHEN mean_tpm >= 1 THEN 'LOW' ELSE 'VERY_LOW' END AS expression_class,
       count(*) AS n_genes, avg(mean_tpm) AS mean_tpm_avg
FROM gene_stats WHERE n_zero_samples::DOUBLE / n_samples < 0.80 GROUP BY 1"""

SPARSE_GENES = "WITH" + _STAGED + """
SELECT gene_id, n_samples, n_zero_samples, n_zero_samples::DOUBLE / n_samples AS zero_fraction
FROM gene_stats WHERE n_zero_samples::DOUBLE / n_samples >= 0.80"""

DETECTION_RATES = "WITH" + _VALID + """,
v AS (SELECT *, trim(upper(gene_id)) AS g FROM valid WHERE gene_id IS NOT NULL),
total AS (SELECT count(DISTINCT (sample_id, loaded_at)) AS u FROM valid)
SELECT g AS gene_id,
       count(DISTINCT (sample_id, loaded_at)) FILTER (WHERE raw_count > 0) AS n_detected,
       count(DISTINCT (sample_id, loaded_at)) AS n_measured,
       count(DISTINCT (sample_id, loaded_at)) FILTER (WHERE raw_count > 0) / any_value(total.u)::DOUBLE AS detection_rate
FROM v CROSS JOIN total GROUP BY g"""

GENE_STATS_BY_TISSUE = "WITH" + _STAGED + """,
tissues AS (
  SELECT DISTINCT trim(upper(sample_id)) AS sample_id, coalesce(trim(lower(tissue)), 'unknown') AS tissue
  FROM sample_sheet
)
SELECT t.tissue, p.gene_id, count(DISTINCT p.sample_id) AS n_samples, avg(p.tpm) AS mean_tpm,
       avg(p.log2_tpm_plus1) AS mean_log2tpm
FROM passing p JOIN tissues t USING (sample_id) GROUP BY t.tissue, p.gene_id"""

TOP_GENES_PER_SAMPLE = "WITH" + _STAGED + """
SELECT sample_id, gene_rank, gene_id, tpm, log2_tpm_plus1 FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY tpm DESC, gene_id ASC) AS gene_rank
  FROM staged) WHERE gene_rank <= 10"""

MITOCHONDRIAL_GENE_IDS = """
SELECT gene_id, starts_with(upper(gene_id), 'MT-') AS is_mitochondrial, count(*) AS n_rows
FROM expression_counts WHERE gene_id IS NOT NULL GROUP BY gene_id"""

ANNOTATION_MISMATCHES = """
WITH measured AS (SELECT DISTINCT trim(upper(gene_id)) AS gene_id FROM expression_counts WHERE gene_id IS NOT NULL),
catalog AS (SELECT upper(gene_id) AS gene_id, chromosome, gene_biotype FROM gene_annotation)
SELECT gene_id, 'NOT_IN_CATALOG' AS issue FROM measured WHERE gene_id NOT IN (SELECT gene_id FROM catalog)
UNION
SELECT gene_id, 'MITO_PREFIX_OFF_MT' FROM catalog
WHERE starts_with(gene_id, 'MT-') AND (chromosome IS DISTINCT FROM 'MT' OR gene_biotype IS DISTINCT FROM 'mitochondrial')
UNION
SELECT gene_id, 'MT_WITHOUT_PREFIX' FROM catalog WHERE chromosome = 'MT' AND NOT starts_with(gene_id, 'MT-')"""

# ---------------------------------------------------------------- conditions and signatures

STANDARD_CONDITIONS = "WITH" + _CONDITIONS + " SELECT * FROM conditions"

CONDITION_CONFLICTS = """
WITH rows AS (
  SELECT trim(upper(sample_id)) AS sample_id, condition,
         CASE WHEN upper(condition) IN ('TUMOR', 'CANCER', 'PDAC') THEN 'TUMOR'
              WHEN upper(condition) IN ('NORMAL', 'ADJACENT', 'HEALTHY') THEN 'NORMAL'
              ELSE 'UNKNOWN' END AS std
  FROM sample_sheet
),
agg AS (
  SELECT sample_id, count(*) AS n_rows, bool_or(std = 'TUMOR') AS t, bool_or(std = 'NORMAL') AS n,
         coalesce(list_sort(list_distinct(list(condition) FILTER (WHERE condition IS NOT NULL))), []) AS raw_conditions
  FROM rows GROUP BY sample_id
)
SELECT sample_id, CASE WHEN t AND n THEN 'CONFLICT' ELSE 'UNLABELLED' END AS issue, n_rows, raw_conditions
FROM agg WHERE (t AND n) OR (NOT t AND NOT n)"""

SHEET_CONDITION_INFERENCE = """
WITH t AS (
  SELECT trim(upper(sample_id)) AS sample_id,
         lower(concat_ws(' ', sample_id, condition, tissue, organism, platform_id, title)) AS text,
         CASE WHEN upper(condition) IN ('TUMOR', 'CANCER', 'PDAC') THEN 'TUMOR'
              WHEN upper(condition) IN ('NORMAL', 'ADJACENT', 'HEALTHY') THEN 'NORMAL'
              ELSE 'UNKNOWN' END AS exact
  FROM sample_sheet
)
SELECT DISTINCT sample_id,
       CASE WHEN contains(text, 'tumor') OR contains(text, 'cancer') OR contains(text, 'pdac')
                 OR contains(text, 'malignant') THEN 'TUMOR'
            WHEN contains(text, 'normal') OR contains(text, 'adjacent') OR contains(text, 'healthy')
                 THEN 'NORMAL'
            ELSE 'UNKNOWN' END AS inferred,
       exact
FROM t"""

UNLABELED_PASSING_SAMPLES = "WITH" + _STAGED + "," + _CONDITIONS + """,
per_sample AS (SELECT sample_id, count(*) AS n_genes FROM passing GROUP BY sample_id)
SELECT p.sample_id,
       CASE WHEN p.sample_id IN (SELECT trim(upper(sample_id)) FROM sample_sheet WHERE sample_id IS NOT NULL)
            THEN 'UNKNOWN_CONDITION' ELSE 'NO_SHEET_ROW' END AS reason,
       p.n_genes
FROM per_sample p WHERE p.sample_id NOT IN (SELECT sample_id FROM conditions)"""

GENE_EXPRESSION_ROWS = "WITH" + _GENE_EXPRESSION + " SELECT * FROM gene_expression"

CONDITION_STATISTICS = "WITH" + _GENE_EXPRESSION + " SELECT * FROM condition_stats"

PAIRED_CONDITIONS = "WITH" + _GENE_EXPRESSION + " SELECT * FROM pairs"

FOLD_CHANGE_CLASSES = "WITH" + _GENE_EXPRESSION + """
SELECT gene_id, log2_fold_change, direction, fc_bucket FROM classes"""

CHANGED_GENES = FOLD_CHANGE_CLASSES + " WHERE abs(log2_fold_change) > 0.1"

CHANGE_RANKS = "WITH" + _GENE_EXPRESSION + """
SELECT gene_id, log2_fold_change, rank_by_change FROM signatures"""

SIGNATURE_ROWS = "WITH" + _GENE_EXPRESSION + " SELECT * FROM signatures"

TOP_50_SIGNATURES = "WITH" + _GENE_EXPRESSION + """
SELECT * FROM signatures WHERE rank_by_change <= 50 ORDER BY rank_by_change"""

SIGNATURE_PARTITION_COUNTS = "WITH" + _GENE_EXPRESSION + """
SELECT direction, expression_class, count(*) AS n_rows FROM signatures GROUP BY ALL"""

STUDY_SIGNATURES = "WITH" + _GENE_EXPRESSION + """,
sample_series AS (SELECT DISTINCT trim(upper(sample_id)) AS sample_id, series_id FROM expression_counts),
per AS (
  SELECT s.series_id, e.gene_id, c.condition, avg(e.log2_tpm_plus1) AS m,
         count(DISTINCT e.sample_id) AS n
  FROM gene_expression e JOIN sample_series s USING (sample_id) JOIN conditions c USING (sample_id)
  GROUP BY ALL
),
paired AS (
  SELECT t.series_id, t.gene_id, t.m AS mean_log2tpm_tumor, n.m AS mean_log2tpm_normal,
         t.n AS n_tumor_samples, n.n AS n_normal_samples, t.m - n.m AS log2_fold_change
  FROM per t JOIN per n ON t.series_id = n.series_id AND t.gene_id = n.gene_id
   AND t.condition = 'TUMOR' AND n.condition = 'NORMAL'
  WHERE abs(t.m - n.m) > 0.1
)
SELECT series_id, gene_id, mean_log2tpm_tumor, mean_log2tpm_normal, n_tumor_samples, n_normal_samples,
       log2_fold_change,
       CASE WHEN log2_fold_change > 0.5 THEN 'UP' WHEN log2_fold_change < -0.5 THEN 'DOWN'
            ELSE 'UNCHANGED' END AS direction,
       row_number() OVER (PARTITION BY series_id ORDER BY round(abs(log2_fold_change), 9) DESC, gene_id)
         AS rank_in_series
FROM paired"""

TISSUE_SIGNATURES = "WITH" + _GENE_EXPRESSION + """,
tissues AS (
  SELECT DISTINCT trim(upper(sample_id)) AS sample_id, coalesce(trim(lower(tissue)), 'unknown') AS tissue
  FROM sample_sheet
),
per AS (
  SELECT t.tissue, e.gene_id, c.condition, avg(e.log2_tpm_plus1) AS m, avg(e.tpm) AS tpm,
         count(DISTINCT e.sample_id) AS n
  FROM gene_expression e JOIN tissues t USING (sample_id) JOIN conditions c USING (sample_id)
  GROUP BY ALL
),
paired AS (
  SELECT t.tissue, t.gene_id, t.m AS mean_log2tpm_tumor, n.m AS mean_log2tpm_normal, t.tpm AS mean_tpm_tumor,
         n.tpm AS mean_tpm_normal, t.n AS n_tumor_samples, n.n AS n_normal_samples, t.m - n.m AS log2_fold_change
  FROM per t JOIN per n ON t.tissue = n.tissue AND t.gene_id = n.gene_id
   AND t.condition = 'TUMOR' AND n.condition = 'NORMAL'
  WHERE abs(t.m - n.m) > 0.1
)
SELECT tissue, gene_id, log2_fold_change, mean_tpm_tumor, mean_tpm_normal, n_tumor_samples, n_normal_samples,
       row_number() OVER (PARTITION BY tissue ORDER BY round(abs(log2_fold_change), 9) DESC, gene_id)
         AS rank_in_tissue
FROM paired"""

# ---------------------------------------------------------------- series-matrix files

_SERIES_LINES = """
lines AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text,
         regexp_replace(file_name, '_series_matrix\\.txt(\\.gz)?$', '') AS series
  FROM series_lines
),
markers AS (
  SELECT file_name,
         min(line_no) FILTER (WHERE text = '!series_matrix_table_begin') AS b
  FROM lines GROUP BY file_name
),
ends AS (
  SELECT l.file_name, min(l.line_no) AS e FROM lines l JOIN markers m USING (file_name)
  WHERE l.text = '!series_matrix_table_end' AND l.line_no > m.b GROUP BY l.file_name
),
ctx AS (SELECT m.file_name, m.b, e.e FROM markers m LEFT JOIN ends e USING (file_name)),
headers AS (
  SELECT l.file_name, list_transform(string_split(l.text, chr(9)), lambda x: trim(x, '"')) AS header
  FROM lines l JOIN ctx c USING (file_name)
  WHERE l.line_no = c.b + 1 AND (c.e IS NULL OR l.line_no < c.e)
),
data AS (
  SELECT l.file_name, l.series, l.line_no, string_split(l.text, chr(9)) AS fields, h.header
  FROM lines l JOIN ctx c USING (file_name) JOIN headers h USING (file_name)
  WHERE l.line_no > c.b + 1 AND (c.e IS NULL OR l.line_no < c.e)
),
cells AS (
  SELECT series, line_no AS row_no, trim(fields[1], '"') AS gene_id, header[i] AS sample_id,
         trim(fields[i], '"') AS value
  FROM data, range(2, len(header) + 1) r(i)
  WHERE len(fields) = len(header) AND starts_with(header[i], 'GSM')
)"""

_NUMBER = "CASE WHEN regexp_full_match(value, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(value AS DOUBLE) END"

SERIES_TEXT_CELLS = "WITH" + _SERIES_LINES + " SELECT series, row_no, gene_id, sample_id, value FROM cells"

SERIES_NUMERIC_CELLS = "WITH" + _SERIES_LINES + """
SELECT series, row_no, sample_id, value, """ + _NUMBER + """ AS raw_count FROM cells"""

SERIES_COUNTS = "WITH" + _SERIES_LINES + """
SELECT series, row_no, gene_id, sample_id, """ + _NUMBER + """ AS raw_count FROM cells"""

SERIES_REJECTED_LINES = "WITH" + _SERIES_LINES + """
SELECT series, line_no, trim(fields[1], '"') AS gene_id, CAST(len(fields) AS INTEGER) AS n_fields,
       CAST(len(header) AS INTEGER) AS n_header_fields
FROM data WHERE len(fields) <> len(header)"""

SERIES_TABLE_SHAPE = "WITH" + _SERIES_LINES + """
SELECT c.series, coalesce(d.kept, 0) AS n_genes,
       coalesce(len(list_filter(h.header[2:], lambda x: starts_with(x, 'GSM'))), 0)::BIGINT AS n_samples,
       coalesce(d.dropped, 0) AS n_dropped
FROM (SELECT DISTINCT m.file_name, l.series FROM ctx m JOIN lines l USING (file_name) WHERE m.b IS NOT NULL) c
LEFT JOIN headers h USING (file_name)
LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE len(fields) = len(header)) AS kept,
                  count(*) FILTER (WHERE len(fields) <> len(header)) AS dropped
           FROM data GROUP BY file_name) d USING (file_name)"""

SERIES_FILE_CHECKS = """
SELECT file_name, regexp_replace(file_name, '_series_matrix\\.txt(\\.gz)?$', '') AS series,
       ends_with(file_name, '.gz') AS is_gzip, count(*) AS n_lines,
       bool_or(ends_with(line, chr(13))) AS crlf,
       bool_or(regexp_replace(line, '\\r$', '') = '!series_matrix_table_begin') AS has_begin,
       bool_or(regexp_replace(line, '\\r$', '') = '!series_matrix_table_end') AS has_end,
       coalesce(arg_min(len(string_split(regexp_replace(line, '\\r$', ''), chr(9))) - 1, line_no)
                FILTER (WHERE starts_with(line, '!Sample_geo_accession')), 0)::BIGINT AS n_samples
FROM series_lines GROUP BY file_name"""

_SERIES_ATTRIBUTES = _SERIES_LINES + """,
acc AS (
  SELECT file_name, list_transform(string_split(text, chr(9))[2:], lambda x: trim(x, '" ')) AS ids
  FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS k
        FROM lines WHERE starts_with(text, '!Sample_geo_accession'))
  WHERE k = 1
),
attr_lines AS (
  SELECT l.file_name, l.series, l.line_no, string_split(l.text, chr(9)) AS fields,
         regexp_replace(string_split(l.text, chr(9))[1], '^!', '') AS attribute
  FROM lines l JOIN ctx c USING (file_name)
  WHERE starts_with(l.text, '!Sample_') AND (c.b IS NULL OR l.line_no < c.b OR (c.e IS NOT NULL AND l.line_no > c.e))
),
attrs AS (
  SELECT a.series, acc.ids[i - 1] AS sample_id, a.attribute,
         CAST(dense_rank() OVER (PARTITION BY a.file_name, a.attribute ORDER BY a.line_no) AS INTEGER) AS occurrence,
         trim(a.fields[i], '" ') AS value
  FROM attr_lines a JOIN acc USING (file_name), range(2, len(a.fields) + 1) r(i)
  WHERE i - 1 <= len(acc.ids)
)"""

SERIES_ATTRIBUTES = "WITH" + _SERIES_ATTRIBUTES + " SELECT * FROM attrs"

SERIES_CONDITIONS = "WITH" + _SERIES_ATTRIBUTES + """,
texts AS (
  SELECT series, sample_id, lower(sample_id || ' ' || string_agg(value, ' ')) AS text
  FROM attrs GROUP BY series, sample_id
)
SELECT series, sample_id,
       CASE WHEN contains(text, 'tumor') OR contains(text, 'cancer') OR contains(text, 'pdac')
                 OR contains(text, 'malignant') THEN 'TUMOR'
            WHEN contains(text, 'normal') OR contains(text, 'adjacent') OR contains(text, 'healthy')
                 THEN 'NORMAL'
            ELSE 'UNKNOWN' END AS condition
FROM texts"""

SERIES_NORMALIZED_ROWS = "WITH" + _SERIES_LINES + """,
limits AS (SELECT count(*) / 4.0 AS min_genes FROM gene_annotation),
counts AS (
  SELECT series, row_no, gene_id, sample_id, """ + _NUMBER + """ AS raw_count FROM cells
),
v AS (SELECT * FROM counts WHERE raw_count IS NOT NULL AND isfinite(raw_count) AND raw_count >= 0),
m AS (
  SELECT series, sample_id, sum(raw_count) AS total, count(*) FILTER (WHERE raw_count > 0) AS detected,
         coalesce(sum(raw_count) FILTER (WHERE starts_with(upper(gene_id), 'MT-')), 0.0)
           / greatest(sum(raw_count), 1.0) AS frac
  FROM v GROUP BY series, sample_id
),
q AS (
  SELECT m.*, (total >= 500000 AND detected >= l.min_genes AND frac <= 0.30) AS qc_pass,
         concat_ws(' | ', CASE WHEN total < 500000 THEN 'LOW_LIBRARY_SIZE' END,
                   CASE WHEN detected < l.min_genes THEN 'FEW_GENES_DETECTED' END,
                   CASE WHEN frac > 0.30 THEN 'HIGH_MITO_FRACTION' END) AS qc_fail_reason
  FROM m CROSS JOIN limits l
)
SELECT v.series, v.row_no, v.sample_id, v.gene_id, v.raw_count,
       CASE WHEN q.total > 0 THEN v.raw_count / q.total * 1000000.0 ELSE 0.0 END AS tpm,
       log2(CASE WHEN q.total > 0 THEN v.raw_count / q.total * 1000000.0 ELSE 0.0 END + 1.0) AS log2_tpm_plus1,
       q.qc_pass, q.qc_fail_reason
FROM v JOIN q USING (series, sample_id)"""

APPROX_DISTINCT_EXACT = """
SELECT trim(upper(gene_id)) AS gene_id, count(DISTINCT trim(upper(sample_id))) AS approx_samples
FROM expression_counts WHERE gene_id IS NOT NULL GROUP BY 1"""

_REFRESH = _VERDICT + """,
stageable AS (SELECT * FROM valid WHERE gene_id IS NOT NULL),
batch_max AS (SELECT batch_seq, max(loaded_at) AS m FROM valid
              WHERE gene_id IS NOT NULL GROUP BY batch_seq),
all_batches AS (SELECT DISTINCT batch_seq FROM valid),
marks AS (
  SELECT a.batch_seq, (SELECT max(m) FROM batch_max b WHERE b.batch_seq < a.batch_seq) AS mark
  FROM all_batches a
),
kept AS (
  SELECT v.* FROM valid v JOIN marks USING (batch_seq) WHERE mark IS NULL OR v.loaded_at > mark
),
totals AS (
  SELECT k.*, sum(raw_count) OVER (PARTITION BY sample_id, loaded_at) AS upload_total FROM kept k
),
normalized AS (
  SELECT t.sample_id, t.gene_id, t.raw_count,
         CASE WHEN upload_total > 0 THEN raw_count / upload_total * 1000000.0 ELSE 0.0 END AS tpm,
         log2(CASE WHEN upload_total > 0 THEN raw_count / upload_total * 1000000.0 ELSE 0.0 END + 1.0)
           AS log2_tpm_plus1,
         q.qc_pass, q.qc_fail_reason, t.loaded_at
  FROM totals t JOIN verdict q USING (sample_id, loaded_at)
),
cleaned AS (
  SELECT trim(upper(gene_id)) AS gene_id, trim(upper(sample_id)) AS sample_id,
         raw_count, tpm, log2_tpm_plus1, qc_pass,
         nullif(trim(qc_fail_reason), '') AS qc_fail_reason, loaded_at
  FROM normalized WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL
)"""

INCREMENTALLY_STAGED_ROWS = "WITH" + _REFRESH + """
SELECT gene_id, sample_id, raw_count, tpm, log2_tpm_plus1, qc_pass, qc_fail_reason, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY gene_id, sample_id ORDER BY """ + _WINNER_ORDER + """) AS rn
      FROM cleaned)
WHERE rn = 1"""

QC_COVERAGE = "WITH" + _VERDICT + """,
uploads AS (SELECT DISTINCT sample_id, loaded_at FROM expression_counts)
SELECT u.sample_id, u.loaded_at, 'sample_qc' AS missing_from
FROM uploads u ANTI JOIN verdict v USING (sample_id, loaded_at)
UNION ALL
SELECT v.sample_id, v.loaded_at, 'expression_counts'
FROM verdict v ANTI JOIN uploads u USING (sample_id, loaded_at)"""

WELCH_STATISTICS = "WITH" + _GENE_EXPRESSION + """,
moments AS (
  SELECT e.gene_id, c.condition, count(*) AS n, avg(log2_tpm_plus1) AS m, var_samp(log2_tpm_plus1) AS v
  FROM gene_expression e JOIN conditions c USING (sample_id) GROUP BY ALL
),
tested AS (
  SELECT t.gene_id, t.n AS n_tumor_samples, n.n AS n_normal_samples, t.m - n.m AS log2_fold_change,
         t.v / t.n AS a, n.v / n.n AS b, (t.v > 0 OR n.v > 0) AND t.n > 1 AND n.n > 1 AS testable
  FROM moments t JOIN moments n USING (gene_id) WHERE t.condition = 'TUMOR' AND n.condition = 'NORMAL'
)
SELECT gene_id, n_tumor_samples, n_normal_samples, log2_fold_change,
       CASE WHEN testable THEN log2_fold_change / sqrt(a + b) END AS t_statistic,
       CASE WHEN testable THEN (a + b) ** 2 / (a * a / (n_tumor_samples - 1) + b * b / (n_normal_samples - 1)) END
         AS degrees_of_freedom
FROM tested"""

STUDY_AGREEMENT = "WITH" + _GENE_EXPRESSION + """,
sample_series AS (SELECT DISTINCT trim(upper(sample_id)) AS sample_id, series_id FROM expression_counts),
per AS (
  SELECT s.series_id, e.gene_id, c.condition, avg(e.log2_tpm_plus1) AS m
  FROM gene_expression e JOIN sample_series s USING (sample_id) JOIN conditions c USING (sample_id)
  GROUP BY ALL
),
changes AS (
  SELECT t.gene_id, t.m - n.m AS fc FROM per t JOIN per n USING (series_id, gene_id)
  WHERE t.condition = 'TUMOR' AND n.condition = 'NORMAL'
)
SELECT c.gene_id, count(*) AS n_series, count(*) FILTER (WHERE fc > 0.5) AS n_up,
       count(*) FILTER (WHERE fc < -0.5) AS n_down, median(fc) AS median_log2_fold_change,
       any_value(f.log2_fold_change) AS pooled_log2_fold_change
FROM changes c LEFT JOIN fold f USING (gene_id) GROUP BY c.gene_id"""

SKIPPED_MEASUREMENTS = f"""
WITH held AS ({INCREMENTALLY_STAGED_ROWS}),
rebuilt AS ({STAGED_ROWS}),
compared AS (
  SELECT r.*,
         CASE WHEN h.gene_id IS NULL THEN 'MISSING' WHEN h.loaded_at < r.loaded_at THEN 'STALE'
              WHEN h.raw_count IS DISTINCT FROM r.raw_count OR h.qc_pass IS DISTINCT FROM r.qc_pass
                OR h.qc_fail_reason IS DISTINCT FROM r.qc_fail_reason
                OR abs(h.tpm - r.tpm) > 1e-6 * greatest(h.tpm, r.tpm) THEN 'RECALCULATED' END AS reason
  FROM rebuilt r LEFT JOIN held h ON h.gene_id = r.gene_id AND h.sample_id = r.sample_id
)
SELECT * FROM compared WHERE reason IS NOT NULL"""

FILE_SIGNATURES = f"""
WITH normalized AS ({SERIES_NORMALIZED_ROWS}),
found AS ({SERIES_CONDITIONS}),
labels AS (SELECT DISTINCT trim(upper(sample_id)) AS sample_id, condition FROM found WHERE condition <> 'UNKNOWN'),
staged AS (
  SELECT * FROM (
    SELECT trim(upper(gene_id)) AS gene_id, trim(upper(sample_id)) AS sample_id, tpm, log2_tpm_plus1, qc_pass,
           row_number() OVER (PARTITION BY trim(upper(gene_id)), trim(upper(sample_id)) ORDER BY raw_count DESC,
             tpm DESC, log2_tpm_plus1 DESC, qc_pass DESC, nullif(qc_fail_reason, '') DESC NULLS LAST) AS rn
    FROM normalized) WHERE rn = 1
),
passing AS (SELECT * FROM staged WHERE qc_pass),
kept AS (SELECT gene_id FROM passing GROUP BY gene_id HAVING count(*) FILTER (WHERE tpm = 0) < 0.8 * count(*)),
means AS (
  SELECT gene_id, condition, avg(log2_tpm_plus1) AS m, avg(tpm) AS tpm, count(*) AS n
  FROM passing JOIN kept USING (gene_id) JOIN labels USING (sample_id) GROUP BY ALL
)
SELECT t.gene_id, t.m AS mean_log2tpm_tumor, n.m AS mean_log2tpm_normal, t.tpm AS mean_tpm_tumor,
       n.tpm AS mean_tpm_normal, t.n AS n_tumor_samples, n.n AS n_normal_samples, t.m - n.m AS log2_fold_change,
       row_number() OVER (ORDER BY round(abs(t.m - n.m), 9) DESC, t.gene_id) AS rank_by_change
FROM means t JOIN means n USING (gene_id)
WHERE t.condition = 'TUMOR' AND n.condition = 'NORMAL' AND abs(t.m - n.m) > 0.1"""
