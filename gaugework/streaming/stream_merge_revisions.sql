-- needs: merge_revisions
SELECT * FROM merge_revisions
