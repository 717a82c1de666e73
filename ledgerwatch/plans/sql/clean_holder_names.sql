SELECT policy_no, holder, regexp_replace(regexp_replace(holder, '[ \t\n\r\v\f\x{00A0}]+', ' ', 'g'), '^ | $', '', 'g') AS clean FROM policy_master
