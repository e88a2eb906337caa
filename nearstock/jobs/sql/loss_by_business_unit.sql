-- uses: loss_summary
SELECT * FROM loss_summary
