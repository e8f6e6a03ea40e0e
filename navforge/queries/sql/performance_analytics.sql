-- uses: graded_metrics, tracking_error
SELECT g.*, tracking_error_pct FROM graded_metrics g LEFT JOIN tracking_error USING (amfi_code)
