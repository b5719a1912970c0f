-- uses: execution_consistency
FROM execution_consistency
